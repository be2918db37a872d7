"""Every query that has a DuckDB statement returns the same rows as that statement."""

import pytest

import support
from gridmeter.plans import core, reports
from gridmeter.plans import sql_statements

NAMES = sql_statements.available()


def _job(name):
    for module in (core, reports):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, name):
    folder = support.data_dir("odd")
    problems = support.compare(_job(name)(spark, folder), sql_statements.statement(name), folder)
    assert not problems, "\n".join(problems)
