"""An ordinal quality classifier: expected grade and the chance of a good one.

Ratings have an order (0 worst).  A cumulative-link model keeps it: one weight
for each hashed text feature gives a score, and ordered thresholds on the
score separate the grades.  Every rating therefore trains the same weights.
The model is fitted on a bounded sample of rated documents; scoring reads
every document once and moves none.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

FEATURE_BITS = 18
MAX_RATED = 10_000  # rated documents that the model is fitted on
MIN_HOLDERS, MIN_SHARE = 4, 0.004  # so many of them, and this part, must hold a feature for it to get a weight
STEPS = 100
PENALTY = 5e-4  # on squared weights
GOOD_GRADE = 2
MIN_CHANCE = 0.5

_LETTERS = re.compile(r"[^\W\d_]+")
_MARKS = re.compile(r"[^\w\s]+")


def features(text: str | None) -> np.ndarray:
    """Hashed words, word beginnings and runs of marks that occur in the text, and its shape in coarse steps."""
    text = text or ""
    words = text.split()
    marks = _MARKS.findall(text)
    found = set(_LETTERS.findall(text.lower()))
    n = len(words) or 1
    shape = (
        f"distinct {len(set(words)) * 10 // n}", f"capitals {sum(map(str.isupper, words)) * 10 // n}",
        f"marks {min(len(marks) * 5 // n, 10)}", f"lines {min(text.count(chr(10)) * 50 // n, 10)}", f"size {n.bit_length()}",
    )
    found.update([f"{w[:5]}-" for w in found if len(w) > 5], [f"{w[:4]}-" for w in found if len(w) > 4])
    found.update(marks)
    found.update(shape)
    hashes = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in found), np.int64, len(found))
    return np.unique(hashes & ((1 << FEATURE_BITS) - 1)).astype(np.int32)


def _chance(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    """``weights`` by feature and ascending ``thresholds``, one fewer than grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """Chance of a grade over 0, over 1, ... for each score."""
        return _chance(score[:, None] - self.thresholds[None, :])


def fit(rated: list[np.ndarray], grades: np.ndarray, levels: int, steps: int = STEPS) -> GradeModel:
    """Most likely weights and thresholds, with a penalty on large weights; without ratings, all is well rated."""
    if not rated:
        return GradeModel(np.zeros(1 << FEATURE_BITS, np.float32), np.full(levels - 1, -40.0))
    lengths = np.array([len(x) for x in rated])
    index = np.concatenate([*rated, np.zeros(0, np.int32)])
    owner = np.repeat(np.arange(len(rated)), lengths)
    often = np.bincount(index, minlength=1 << FEATURE_BITS) >= max(MIN_HOLDERS, MIN_SHARE * len(rated))
    index, owner = index[often[index]], owner[often[index]]
    weights = np.zeros(1 << FEATURE_BITS)
    over = (grades[:, None] > np.arange(levels - 1)[None, :]).mean(axis=0).clip(0.001, 0.999)
    first, gaps = -np.log(over[0] / (1 - over[0])), np.log(np.maximum(np.diff(-np.log(over / (1 - over))), 0.1))
    parameters = [weights, np.concatenate([[first], gaps])]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        weights, (first, *gaps) = parameters
        thresholds = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        score = np.bincount(owner, weights[index], minlength=len(rated))
        # Bounds of each document's own grade on the score scale.
        low = np.concatenate([[-np.inf], thresholds])[grades] - score
        high = np.concatenate([thresholds, [np.inf]])[grades] - score
        p_low, p_high = _chance(low), _chance(high)
        p_low[np.isneginf(low)], p_high[np.isposinf(high)] = 0, 1
        d_low, d_high = p_low * (1 - p_low), p_high * (1 - p_high)
        p = np.maximum(p_high - p_low, 1e-9)
        by_score = (d_high - d_low) / p / len(rated)
        by_threshold = np.zeros(levels + 1)
        np.add.at(by_threshold, grades + 1, -d_high / p / len(rated))
        np.add.at(by_threshold, grades, d_low / p / len(rated))
        by_threshold = by_threshold[1:-1]
        tail = by_threshold[::-1].cumsum()[::-1]
        slopes = [
            np.bincount(index, by_score[owner], minlength=len(weights)) + PENALTY * weights,
            np.concatenate([[tail[0]], tail[1:] * np.exp(gaps)]),
        ]
        for value, slope, mean, square in zip(parameters, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights, (first, *gaps) = parameters
    return GradeModel(weights.astype(np.float32), first + np.concatenate([[0], np.cumsum(np.exp(gaps))]))


def learn_grades(documents: DataFrame, ratings: DataFrame, levels: int, max_rated: int = MAX_RATED) -> GradeModel:
    """A model fitted on ``ratings(doc_id, grade)`` of ``documents(doc_id, text)``.

    At most ``max_rated`` ratings are used, drawn by a hash of their id; this
    bounds what is broadcast and what reaches the driver.  Ratings without an
    id, a grade or a document are passed over.
    """
    drawn = ratings.where("doc_id is not null").where(F.col("grade").between(0, levels - 1))
    drawn = drawn.select(F.col("doc_id").alias("_id"), F.col("grade").cast("int").alias("grade")).orderBy(F.xxhash64("_id"), "_id", "grade").limit(max_rated)
    rated = documents.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("grade", "text")

    def extract(batches):
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["grade", "features"])

    table = rated.mapInArrow(extract, "grade int, features array<int>").toArrow()
    return fit([np.asarray(x.values) for x in table["features"]], table["grade"].to_numpy().astype(np.int64), levels)


def grade_documents(documents: DataFrame, model: GradeModel, good: int = GOOD_GRADE, min_chance: float = MIN_CHANCE) -> DataFrame:
    """``(doc_id, text, expected_grade, good_chance, selected)`` for every row of ``documents(doc_id, text)``.

    ``good_chance`` is the chance of grade ``good`` or better; documents with
    at least ``min_chance`` are selected.  A null text is graded like an empty one,
    a text of any length as a whole, and repeated rows each.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def score(batches):
        model = GradeModel(*shared.value)
        for batch in batches:
            scores = np.array([model.weights[features(t.as_py())].sum() for t in batch.column(1)], float)
            above = model.above(scores)
            yield pa.record_batch(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, good - 1])], ["doc_id", "text", "expected_grade", "good_chance"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    graded = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, text string, expected_grade double, good_chance double")
    return graded.withColumn("selected", F.col("good_chance") >= min_chance)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from ``labels(doc_id, quality, toxic)``: 0 toxic, 1 poor, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def graded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades for the whole ``documents`` table, learned from ``labels``."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_grades(documents, ratings_of(read_table(spark, tables_dir, "labels")), 3)
    return grade_documents(documents, model).drop("text")
