"""Structured Streaming jobs that keep the batch results current as landing files arrive."""
from gridmeter.streaming.telemetry import SINKS, TelemetryStream, LineStream

__all__ = ["LineStream", "SINKS", "TelemetryStream"]
