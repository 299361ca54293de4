"""Text quality scores from naive-Bayes support vectors.

A text is described by which n-grams it holds, not by how often: n-grams of
character classes (letters, capitals, digits, and each kind of punctuation),
hashed words and word pairs, and runs of one repeated word.  Each indicator is
scaled by the log ratio of its smoothed counts in good and bad texts, and a
linear hinge-loss model is fitted to the scaled indicators by dual coordinate
descent.  A logistic curve turns its margin into a score from 0 to 1.

The model is fitted on a bounded sample of labelled rows; every row is scored,
over its whole text.  Null and empty texts hold no n-gram and get the score of
the model's bias.  If the labelled rows are of one class only, or there are
none, every text gets the share of good rows (none: 0.5).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import groups, read_table, split_words

#: Labelled rows that the model is fitted on, chosen by a hash of their text.
TRAINING_ROWS = 4000

_WORD_SLOTS = 1 << 16
_CLASS_GRAM = 4
# Classes of characters: other, lower case, capital, digit, space, line end, and one for each common mark.
_CLASSES = np.zeros(256, np.int64)
_CLASSES[97:123] = _CLASSES[128:] = 1
_CLASSES[65:91] = 2
_CLASSES[48:58] = 3
_CLASSES[[32, 9]] = 4
_CLASSES[[10, 13]] = 5
for _class, _marks in enumerate((".", ",;:", "!?", "|", "*", "#$%", "&", "'\"-()", "<>{}[]="), start=6):
    _CLASSES[[ord(mark) for mark in _marks]] = _class
_CLASS_SLOTS = 16**_CLASS_GRAM
_REPEATS = 8
N_FEATURES = _CLASS_SLOTS + _WORD_SLOTS + _REPEATS


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct indicators of all texts, and where each text's begin (one entry more than texts)."""
    words = split_words([t.encode("utf-8", "replace") for t in texts])
    code = np.zeros(max(0, len(words.buffer) - _CLASS_GRAM), np.int64)
    of_byte = _CLASSES[words.buffer]
    for i in range(_CLASS_GRAM):
        code = code * 16 + of_byte[i : i + len(code)]
    text_of_byte = np.repeat(np.arange(len(texts)), np.diff(words.offsets))[: len(code)]
    # An n-gram that runs over the end of its text is none.
    whole = np.arange(len(code)) + _CLASS_GRAM < words.offsets[1:][text_of_byte] if len(code) else np.zeros(0, bool)
    text_of_word = words.text_index()
    joined = text_of_word[1:] == text_of_word[:-1]
    pairs = (words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[joined]
    slot = lambda h: (h >> np.uint64(40)).astype(np.int64) % _WORD_SLOTS + _CLASS_SLOTS
    same = np.concatenate([[False], (words.hashes[1:] == words.hashes[:-1]) & joined]) if len(words.hashes) else np.zeros(0, bool)
    place = np.arange(len(same))
    run = np.minimum(place - np.maximum.accumulate(np.where(same, 0, place)), _REPEATS) if len(same) else place
    keys = np.concatenate(
        [
            text_of_byte[whole] * N_FEATURES + code[whole],
            text_of_word * N_FEATURES + slot(words.hashes),
            text_of_word[1:][joined] * N_FEATURES + slot(pairs),
            text_of_word[same] * N_FEATURES + _CLASS_SLOTS + _WORD_SLOTS + run[same] - 1,
        ]
    )
    if len(texts) * N_FEATURES < 2**31:
        keys = keys.astype(np.int32)  # sorts three times as fast
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys % N_FEATURES, np.searchsorted(keys, np.arange(len(texts) + 1) * N_FEATURES)


@dataclass(frozen=True)
class QualityModel:
    """Weight of each indicator, bias, and the logistic curve from margin to score."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, texts: list[str]) -> np.ndarray:
        held, first = features(texts)
        total = np.concatenate([[0.0], np.cumsum(self.weights[held], dtype=np.float64)])
        size = np.sqrt(np.maximum(1, np.diff(first)))
        margin = np.diff(total[first]) / size + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 6) -> QualityModel:
    """Fit the model to each row's indicators and whether it is good."""
    n_good = int(good.sum())
    if n_good in (0, len(good)):
        share = min(max(n_good / len(good), 1e-6), 1 - 1e-6) if len(good) else 0.5
        return QualityModel(np.zeros(N_FEATURES, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side]), minlength=N_FEATURES) + 1.0 for side in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    ratio[counts[0] + counts[1] < 5] = 0  # seen in one or two rows: no evidence
    rows = [r[ratio[r] != 0] for r in rows]
    size = np.array([np.sqrt(max(1, len(r))) for r in rows])
    values = [ratio[r] / s for r, s in zip(rows, size)]
    sign = np.where(good, 1.0, -1.0)
    # Both classes weigh the same in total.
    most = cost * np.where(good, len(good) / (2 * n_good), len(good) / (2 * (len(good) - n_good)))
    weights, bias, alpha = np.zeros(N_FEATURES), 0.0, np.zeros(len(rows))
    norm = np.array([v @ v + 1 for v in values])
    draw = np.random.default_rng(5)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            updated = min(max(alpha[i] - gradient / norm[i], 0.0), most[i])
            step = (updated - alpha[i]) * sign[i]
            if step:
                alpha[i] = updated
                weights[rows[i]] += step * values[i]
                bias += step
    margin = np.array([weights[r] @ v for r, v in zip(rows, values)]) + bias
    slope, offset = _logistic(margin, good)
    return QualityModel((weights * ratio).astype(np.float32), bias, slope, offset)


def _logistic(margin: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve of best likelihood, by Newton's method."""
    # Targets a little off 0 and 1 keep the curve finite when the classes part cleanly.
    n = good.sum()
    target = np.where(good, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    at, x = np.array([1.0, 0.0]), np.stack([margin, np.ones(len(margin))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-6 * np.eye(2), x @ (target - p))
        at = at + np.clip(step, -5, 5)
    return float(at[0]), float(at[1])


def train(labelled: DataFrame, text: str = "text", good: str = "good", max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``max_rows`` rows with a text and a 0/1 label, drawn by a hash of the text."""

    @F.arrow_udf("array<int>")
    def indicators(texts: pa.Array) -> pa.Array:
        found = [features(group) for group in groups(texts)]
        return pa.array([held[a:b].astype(np.int32) for held, first in found for a, b in zip(first, first[1:])], pa.list_(pa.int32()))

    known = labelled.where(F.col(good).isNotNull()).select(F.col(text).alias("text"), F.col(good).alias("good"))
    share = min(1.0, 1.2 * max_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).limit(max_rows)
    rows = drawn.select("good", indicators("text").alias("held")).toArrow()
    held = [np.asarray(r.values if r.values is not None else [], np.int64) for r in rows["held"]]
    return fit(held, rows["good"].to_numpy() == 1)


def scorer(model: QualityModel):
    """A column function from text to its quality score."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.score(group) for group in groups(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score


def score_documents(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: higher for texts that look more like the good ones."""
    return docs.withColumn("score", scorer(model)(F.col(text)))


def _fold(doc_id: Column, n: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def train_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents outside the held-out fifth."""
    judged = labels.where(_fold(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").alias("good"))
    return train(docs.select("doc_id", "text").join(judged, "doc_id"))


#: Documents with at least this score count as good.
ACCEPTED = 0.3


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never sees the held-out fifth of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id",
        (_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= ACCEPTED, 1).otherwise(0).alias("predicted"),
    )
