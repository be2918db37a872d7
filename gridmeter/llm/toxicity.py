"""Toxicity scores from a support vector machine with a gapped subsequence string kernel.

Two fragments of text are alike if they share subsequences of four letters; the more a
subsequence is stretched by other characters, the less it counts.  An insult therefore
keeps most of its likeness when characters are inserted or it is spelled with gaps.

The kernel is approximated by its values at some landmark fragments (Nystroem's method), and a
linear machine is trained on those.  Because the kernel is a sum over subsequences, the
trained machine folds into one weight per subsequence, so scoring takes table look-ups only.

Labels belong to whole texts, while an insult takes a few characters.  Training alternates
between picking the most telling fragment of each text and fitting the machine to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Subsequences of four letters within six characters; each inserted character multiplies by DECAY.
OFFSETS = [(0, *rest) for rest in combinations(range(1, 6), 3)]
DECAY = 0.6
SPAN = 6

# Subsequences that start within this many characters form a fragment.
FRAGMENT = 8

# Labelled texts of each class that training reads at most, and landmarks it uses at most.
TRAINING_TEXTS = 1500
LANDMARKS = 300

ROUNDS = 3

# Characters scored at a time, a memory bound for very long texts.
_BLOCK = 1 << 17

_SIZE = 32**4
_WEIGHTS = np.array([DECAY ** (o[-1] - 3) for o in OFFSETS], np.float32)

# Letters a to z are 1 to 26, other letters share 27 to 31, everything else is 0.
_CLASSES = np.array(
    [0 if not chr(c).isalpha() else ord(chr(c)) - 96 if "a" <= chr(c) <= "z" else 27 + c % 5 for c in range(0x3000)],
    np.int32,
)


def letters_of(text: str | None) -> np.ndarray:
    """Letter classes of a text, with other characters reduced to one gap, and none between single letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.where(points < len(_CLASSES), _CLASSES[np.minimum(points, len(_CLASSES) - 1)], 27 + points % 5)
    found = np.concatenate([[0, 0], found, [0, 0]]).astype(np.int32)
    gap = found == 0
    found = found[~(gap & np.roll(gap, 1))]
    gap = found == 0
    return found[~(gap & np.roll(gap, 2) & np.roll(gap, -2))]


def subsequences(letters: np.ndarray) -> np.ndarray:
    """For each start and each stretch, the number of the subsequence, or 0 if a gap is among its letters."""
    n = len(letters)
    padded = np.concatenate([letters, np.zeros(SPAN, np.int32)])
    out = np.empty((len(OFFSETS), n), np.int32)
    for row, (_, b, c, d) in enumerate(OFFSETS):
        w, x, y, z = padded[:n], padded[b : n + b], padded[c : n + c], padded[d : n + d]
        out[row] = (w << 15 | x << 10 | y << 5 | z) * ((w != 0) & (x != 0) & (y != 0) & (z != 0))
    return out


def fragment_sums(letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each start, the weights of the subsequences in the fragment that begins there."""
    n = len(letters)
    if not n:
        return np.zeros(1, np.float32)
    padded = np.concatenate([letters, np.zeros(SPAN, np.int32)])
    a, b, c = padded << 15, padded << 10, padded << 5
    total = np.zeros(n + FRAGMENT, np.float64)
    for (_, i, j, k), weight in zip(OFFSETS, _WEIGHTS, strict=True):
        # Subsequences with a gap among their letters have weight zero in the table.
        total[:n] += weights[a[:n] | b[i : n + i] | c[j : n + j] | padded[k : n + k]] * weight
    running = np.concatenate([[0.0], np.cumsum(total)])
    return running[FRAGMENT : FRAGMENT + n] - running[:n]


def _fit_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last column of ``x`` is 1."""
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        active = y * (x @ w) < 1
        xa, ca = x[active], cost[active, None]
        new = np.linalg.solve(ridge + xa.T @ (xa * ca), xa.T @ (ca[:, 0] * y[active]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _kernel_rows(fragments: list[np.ndarray]) -> np.ndarray:
    """Subsequence numbers (one row per fragment) of fragments given as letters."""
    width = FRAGMENT + SPAN
    letters = np.zeros((len(fragments), width), np.int32)
    for row, fragment in enumerate(fragments):
        letters[row, : len(fragment)] = fragment[:width]
    codes = subsequences(letters.ravel()).reshape(len(OFFSETS), len(fragments), width)
    return codes[:, :, :FRAGMENT].transpose(1, 0, 2).reshape(len(fragments), -1)


def _against(landmarks: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Kernel values of fragments (rows) with landmarks."""
    stretch = np.repeat(_WEIGHTS, FRAGMENT)
    known = np.unique(landmarks)
    known = known[known > 0]
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    for column, codes in enumerate(landmarks):
        real = codes > 0
        np.add.at(table[:, column], np.searchsorted(known, codes[real]), stretch[real])
    at = np.searchsorted(known, rows)
    at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != rows)] = len(known)
    out = np.zeros((len(rows), len(landmarks)), np.float32)
    for column in range(rows.shape[1]):
        out += table[at[:, column]] * stretch[column]
    return out


@dataclass
class ToxicityModel:
    """One weight per subsequence, and the line that turns the highest fragment sum into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def highest(self, text: str | None) -> float:
        letters = letters_of(text)
        step = _BLOCK - FRAGMENT - SPAN
        return max(
            float(fragment_sums(letters[at : at + _BLOCK], self.weights).max())
            for at in range(0, max(1, len(letters)), step)
        )

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.highest(text) + self.offset, -30, 30))))


def _association(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much more often each subsequence occurs in toxic texts than in others; a first guess at the weights."""
    counts = np.zeros((2, _SIZE), np.float32)
    for letters, label in zip(texts, toxic, strict=True):
        counts[int(label), np.unique(subsequences(letters)[0])] += 1
    n = np.array([[(~toxic).sum()], [toxic.sum()]])
    odds = np.log((counts + 0.5) / (n + 1))
    weights = np.where(counts[1] >= 3, np.maximum(odds[1] - odds[0], 0) * np.sqrt(counts[1]), 0).astype(np.float32)
    weights[0] = 0
    return weights


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, with targets drawn slightly inwards."""
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    centre, scale = x.mean(), x.std() + 1e-9
    z = np.stack([(x - centre) / scale, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), z.T @ (target - p) - 1e-3 * w)
        w += np.clip(step, -2, 2)
    return w[0] / scale, w[1] - w[0] * centre / scale


def train(texts: list[str | None], toxic: list[bool]) -> ToxicityModel:
    """Fit a model to labelled texts.  Without both labels, every text scores as the known one does."""
    label = np.array(toxic, bool)
    if label.all() or not label.any():
        return ToxicityModel(np.zeros(_SIZE, np.float32), 0.0, 5.0 if len(label) and label.all() else -5.0)
    letters = [letters_of(text) for text in texts]
    # Every third text is left out of fitting and sets the probabilities.
    fitted = np.arange(len(letters)) % 3 > 0
    if len(set(label[fitted])) < 2 or len(set(label[~fitted])) < 2:
        fitted[:] = True
    weights = _association([x for x, f in zip(letters, fitted, strict=True) if f], label[fitted])
    rng = np.random.default_rng(0)
    against: list[np.ndarray] = []
    for _ in range(ROUNDS):
        witnesses = []
        for x, is_toxic, used in zip(letters, label, fitted, strict=True):
            if used:
                sums = fragment_sums(x, weights)
                best = int(sums.argmax())
                if not is_toxic:
                    against += [x[best : best + FRAGMENT + SPAN], *(x[i : i + FRAGMENT + SPAN] for i in rng.integers(0, len(x) or 1, 4))]
                elif sums[best] > 0:
                    witnesses.append((sums[best], x[best : best + FRAGMENT + SPAN]))
        if not witnesses:
            break
        rows = _kernel_rows([x for _, x in witnesses] + against)
        y = np.where(np.arange(len(rows)) < len(witnesses), 1.0, -1.0)
        half = LANDMARKS // 2
        chosen = np.concatenate(
            [rng.permutation(len(witnesses))[:half], len(witnesses) + rng.permutation(len(against))[:half]]
        )
        landmarks = np.unique(rows[chosen], axis=0)
        values, vectors = np.linalg.eigh(_against(landmarks, landmarks).astype(np.float64))
        kept = values > 1e-4 * values.max()
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        x = np.concatenate([_against(landmarks, rows) @ whiten, np.ones((len(rows), 1))], axis=1)
        cost = np.where(y > 0, 0.3, 0.3 * min(1.0, len(witnesses) / len(against)) ** 0.5)
        machine = _fit_machine(x, y, cost)
        weights = np.zeros(_SIZE, np.float32)
        for codes, alpha in zip(landmarks, whiten @ machine[:-1], strict=True):
            np.add.at(weights, codes, alpha * np.repeat(_WEIGHTS, FRAGMENT))
        weights[0] = 0
    model = ToxicityModel(weights, 1.0, 0.0)
    check = ~fitted if not fitted.all() else fitted
    highest = np.array([fragment_sums(x, weights).max() for x, c in zip(letters, check, strict=True) if c])
    model.slope, model.offset = _logistic(highest, label[check])
    return model


def learn_toxicity(labelled: DataFrame, texts_per_class: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model from ``doc_id``, ``text`` and ``toxic`` (0 or 1; rows without a label are not used).

    At most ``texts_per_class`` texts of each class are read, chosen by a hash of ``doc_id``.
    """
    rows = []
    for label in (0, 1):
        ids = labelled.where(F.col("toxic") == label).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = ids.limit(texts_per_class)
        rows += labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: r["doc_id"])
    return train([r["text"] for r in rows], [r["toxic"] == 1 for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The probability that each text is toxic.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows are scored
    each for itself.  Null and empty texts get the score of a text without any insult.

    Returns ``doc_id`` and ``score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without texts that score at least ``threshold``, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([shared.value.score(text) < threshold for text in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
