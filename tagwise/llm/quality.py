"""Document quality by a regularised quadratic discriminant over text statistics.

Each text becomes a short vector of transformed statistics of its bytes, words
and lines.  Each class of labelled documents is a normal distribution whose
covariance is shrunk towards a diagonal one; a document's score follows from
the difference of its two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.tables import read_table, saved
from tagwise.llm.words import texts_of, word_hashes

#: Share of each covariance taken from its own diagonal and from the pooled covariance.
SHRINKAGE, POOLED = 0.05, 0.05
#: Score from which a document counts as good.
GOOD = 0.7

#: Byte groups whose shares describe a text.
_GROUPS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": [32], "line": [10], "stop": [33, 46, 63],
           "comma": [44], "sign": [i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,!?"], "other": range(128, 256)}
STATISTICS = [*_GROUPS, "words", "word_length", "distinct", "top_word", "line_words", "repeated_lines"]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = np.zeros(256, np.int64)
    for i, group in enumerate(_GROUPS.values()):
        kinds[list(group)] = i + 1
    for rows, data, offsets in texts_of(batches):
        words, bounds = word_hashes(data, offsets)
        kind = kinds[data]
        values = np.zeros((len(rows), len(STATISTICS)))
        for i, (a, b, x, y) in enumerate(zip(offsets, offsets[1:], bounds, bounds[1:])):
            shares = np.bincount(kind[a:b], minlength=len(_GROUPS) + 1)[1:] / max(b - a, 1)
            _, counts = np.unique(words[x:y], return_counts=True)
            n = max(y - x, 1)
            lines = [line for line in data[a:b].tobytes().split(b"\n") if line]
            values[i] = [*np.log(shares + 1e-3), np.log1p(y - x), np.log1p((b - a) / n),
                         np.log((len(counts) + 1) / (y - x + 1)) / np.log(n + 2), np.log((counts.max(initial=0) + 1) / (n + 2)),
                         np.log1p(n / max(len(lines), 1)), np.log(1.01 - len(set(lines)) / max(len(lines), 1))]
        yield pa.record_batch({"doc_id": rows.column("doc_id").cast(pa.int64()), "x": pa.array(list(values), pa.list_(pa.float64()))})


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics ``x``, in the order of ``STATISTICS``, of every whole text."""
    return docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, x array<double>")


def fit(labelled: DataFrame) -> dict:
    """Discriminant from rows of ``x`` and ``quality`` (0 or 1; others are ignored).

    Spark sums over all rows; only one mean and one covariance per class
    reach the driver.  If a class has no rows, all documents get the share of good ones.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = labelled.where("quality in (0, 1)").groupBy("quality").agg(
        F.count("*").alias("n"), *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(d)],
        *[F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"s{i}_{j}") for i, j in pairs]).collect()
    classes = {}
    for row in sums:
        mean = np.array([row[f"s{i}"] for i in range(d)]) / row.n
        covariance = np.zeros((d, d))
        for i, j in pairs:
            covariance[i, j] = covariance[j, i] = row[f"s{i}_{j}"] / row.n - mean[i] * mean[j]
        classes[row.quality] = (row.n, mean, covariance)
    total = sum(n for n, _, _ in classes.values())
    model = {"good": classes[1][0] / total if 1 in classes else 0.0 if total else 0.5, "classes": []}
    if len(classes) == 2:
        pooled = sum(n * c for n, _, c in classes.values()) / total
        for quality in (0, 1):
            n, mean, covariance = classes[quality]
            covariance = (1 - POOLED) * covariance + POOLED * pooled
            covariance = (1 - SHRINKAGE) * covariance + SHRINKAGE * np.diag(np.diag(covariance)) + 1e-4 * np.eye(d)
            factor = np.linalg.cholesky(covariance)
            model["classes"].append((np.log(n / total) - np.log(np.diag(factor)).sum(), mean, np.linalg.inv(factor)))
    return model


def scores(model: dict, x: np.ndarray) -> np.ndarray:
    """Chance, between 0 and 1, that documents with statistics ``x`` are good."""
    if not model["classes"]:
        return np.full(len(x), model["good"])
    bad, good = (offset - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1) for offset, mean, whiten in model["classes"])
    return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` after learning from the documents in ``labels`` (``doc_id``, ``quality``).

    Returns ``doc_id``, ``score`` and ``predicted`` (1 from a score of ``GOOD``).
    Null texts count as empty and are scored too.  Labels of unknown
    documents and null labels are ignored, as are all other columns.
    """
    statistics = saved(text_statistics(docs), "statistics")
    model = fit(statistics.join(labels.select("doc_id", "quality"), "doc_id"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("x").to_pylist(), float).reshape(-1, len(STATISTICS))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores(model, x))})
    return statistics.mapInArrow(apply, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be bad, whatever their ids; all columns stay.

    Texts are read once more to be judged, so that they need not be moved to their scores.
    """
    model = fit(text_statistics(docs).join(labels.select("doc_id", "quality"), "doc_id"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [scores(model, np.array(part.column("x").to_pylist(), float).reshape(-1, len(STATISTICS))) >= GOOD
                    for part in _statistics(iter([batch.select(["doc_id", "text"])]))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *good])))
    return docs.mapInArrow(keep, docs.schema)


def _fold(parts: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; a fourth of the documents lends no labels to the model."""
    labels = read_table(spark, tables_dir, "labels").where(_fold(4) != 2)
    return score_quality(read_table(spark, tables_dir, "documents"), labels).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")
