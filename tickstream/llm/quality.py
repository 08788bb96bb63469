"""Text quality on an ordered scale: cumulative-link regression over hashed text.

One set of weights on hashed features gives a text one number; ordered
thresholds cut that number into grades, so the chance of at least grade j is a
logistic function of its distance from threshold j.  The result is an expected
grade and the tail probabilities, and texts are selected by one of those.

Features are shares of a text's words: the word itself, its first and its last
characters, and whether it repeats the word before it or recurs within the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import words
from tickstream.llm.learning import labelled_sample, learn

SAMPLE = 2_000
SLOTS = 1 << 16
STEPS = 60
SELECT_FROM, SELECT_AT = 1, 0.5


@dataclass
class Grader:
    weights: np.ndarray
    thresholds: np.ndarray  #: rising; one less than there are grades
    grades: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """The chance of at least the second, third, ... grade, per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -40, 40)))


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all features, the text of each, and its share of that text."""
    w = words.split_words(data, offsets, words.SPACED)
    values = words._BYTE_VALUES[data]
    ends = words.hash_ranges(values, np.maximum(w.start, w.end - 3), w.end, words._BYTE_BASE)
    begins = words.hash_ranges(values, w.start, np.minimum(w.end, w.start + 3), words._SECOND_BASE)
    repeats = np.zeros(len(w), np.uint64)
    repeats[1:] = (w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1])
    slots = np.concatenate([w.hash, ends, begins, words.mix(repeats + np.uint64(5))]) % np.uint64(SLOTS - 1)
    n = np.maximum(np.diff(w.first), 1)
    known = np.arange(len(offsets) - 1)  # the last slot tells how many words recur in the text
    distinct = np.bincount(np.unique(np.stack((w.row, w.hash.view(np.int64)), 1), axis=0)[:, 0], minlength=len(known)) if len(w) else np.zeros(len(known))
    slots = np.concatenate((slots.astype(np.int64), np.full(len(known), SLOTS - 1)))
    rows = np.concatenate((np.tile(w.row, 4), known))
    return slots, rows, np.concatenate((np.tile(1 / n[w.row], 4), np.where(np.diff(w.first) > 0, 1 - distinct / n, 0)))


def train(sample: pa.Table, steps: int = STEPS) -> Grader:
    """Fits weights and thresholds to a table of ``text`` and ``label``, any integers as grades.

    With no or only one grade in the sample, every text gets that grade (or 0).
    """
    grades = np.unique(sample["label"].to_numpy()) if sample.num_rows else np.zeros(1, np.int64)
    if len(grades) < 2:
        return Grader(np.zeros(SLOTS), np.zeros(0), grades)
    _, _, data, offsets = next(words.text_slices(sample["text"], 1 << 40))
    slots, rows, share = _features(data, offsets)
    key, place = np.unique(rows * SLOTS + slots, return_inverse=True)
    share = np.bincount(place, share)
    rows, slots = key // SLOTS, key % SLOTS
    above = sample["label"].to_numpy()[:, None] >= grades[1:]
    rate = above.mean(0)
    grader = Grader(np.zeros(SLOTS), -np.log(rate / (1 - rate)), grades)
    mean, spread = np.zeros(SLOTS), np.zeros(SLOTS)
    gaps_mean, gaps_spread = np.zeros(len(rate)), np.zeros(len(rate))
    for step in range(1, steps + 1):
        scores = np.bincount(rows, share * grader.weights[slots], minlength=len(above))
        miss = (grader.tails(scores) - above) / len(above)
        slope = np.bincount(slots, share * miss.sum(1)[rows], minlength=SLOTS) + 1e-6 * grader.weights
        for value, g, m, v in ((grader.weights, slope, mean, spread), (grader.thresholds, -miss.sum(0), gaps_mean, gaps_spread)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            value -= 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        grader.thresholds = np.maximum.accumulate(grader.thresholds)
    return grader


def grade(docs: DataFrame, grader: Grader, text_col: str = "text") -> DataFrame:
    """Adds ``expected_grade`` and ``tails`` to every row.

    ``tails`` holds the probability of at least each grade above the lowest.  A
    null text counts as empty and is graded by the thresholds alone.  Columns of
    these names are replaced.
    """
    rows = docs.drop("expected_grade", "tails")
    names = rows.columns
    sent = docs.sparkSession.sparkContext.broadcast(grader)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        g = sent.value
        for batch in batches:
            for a, b, data, offsets in words.text_slices(batch.column(names.index(text_col))):
                slots, row, share = _features(data, offsets)
                tails = g.tails(np.bincount(row, share * g.weights[slots], minlength=b - a))
                expected = g.grades[0] + tails @ np.diff(g.grades) if len(g.thresholds) else np.full(b - a, float(g.grades[0]))
                yield pa.record_batch([*(c.slice(a, b - a) for c in batch.columns), pa.array(expected), pa.array(list(tails), pa.list_(pa.float64()))], names=[*names, "expected_grade", "tails"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "expected_grade double, tails array<double>"])
    return rows.mapInArrow(run, schema)


def document_quality(spark: SparkSession, data_dir: str, most: int = SAMPLE) -> DataFrame:
    """Grades every document of the folder and selects those that are likely good prose.

    Ratings come from the folder's labels: 0 for poor text, 1 for good text that
    is toxic, 2 for good text.  At most ``most`` rated rows are learned from.
    """
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    rating = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    grader = learn(labelled_sample(docs, labels, rating, F.col("quality").isNotNull(), most), train)
    tail = F.coalesce(F.try_element_at("tails", F.lit(SELECT_FROM)), F.lit(0.0))
    return grade(docs.select("doc_id", "text"), grader).select("doc_id", "expected_grade", tail.alias("p_good"), (tail >= SELECT_AT).alias("selected"))
