"""How far the word use of every source lies from the other sources of its language.

Terms are counted per source with Spark.  The kept terms of a language are
dealt into ranges of bounded size, and every source holds one array of
(term id, count), sorted by id, in each range.  Every unordered pair of sources meets
once per range: a galloping search finds the terms they share, and those that
only one or neither of them uses are priced without being listed.  All figures
are integers, so results do not depend on the order of the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.llm.tables import read_table, saved
from tagwise.llm.words import LOWER, LOWER_VALUES, hash_runs, mix, runs, texts_of

#: A share of 1 in the integer scale of all shares.
WHOLE = 1_000_000_000
#: Documents of its language that a term must occur in, and terms reported for a source.
LEAST_DOCUMENTS, MOST_TERMS = 3, 200
#: Languages whose totals are small enough to send to every task.
FEW_LANGUAGES = 10_000
#: Terms in a range, on average.
RANGE_TERMS = 1024

#: Bytes of terms: ASCII letters and all characters beyond ASCII.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[65:91] = TERM_BYTES[97:123] = TERM_BYTES[128:] = True
#: Bytes of text whose terms are counted at a time.
COUNTED_BYTES = 1 << 22


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The lower-cased runs of bytes from ``starts`` to ``ends``."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(LOWER[data[places]])]).cast(pa.string())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term in every source, for a few megabytes of text at a time."""
    for rows, data, offsets in texts_of(batches, most=COUNTED_BYTES):
        langs, sources = (rows.column(c).dictionary_encode().indices.to_numpy().astype(np.uint64) for c in ("lang", "source"))
        starts, ends = runs(TERM_BYTES[data], offsets)
        document = np.searchsorted(offsets, starts, "right") - 1
        # A term of a source is known by one hash, so that a single stable sort brings its occurrences together.
        group = mix(langs * np.uint64(len(rows) + 1) + sources + np.uint64(1))
        key = mix(hash_runs(LOWER_VALUES[data], starts, ends) + group[document])
        order = np.argsort(key, kind="stable")
        key, document = key[order], document[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        first = np.flatnonzero(new)
        new[1:] |= document[1:] != document[:-1]
        held = np.concatenate([[0], np.cumsum(new)])
        bounds = np.append(first, len(key))
        of = pa.array(document[first])
        yield pa.record_batch([rows.column("lang").take(of), rows.column("source").take(of),
                               _strings(data, starts[order[first]], ends[order[first]]),
                               pa.array(np.diff(bounds)), pa.array(np.diff(held[bounds]))],
                              names=["lang", "source", "term", "n", "docs"])


def _term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every term in every source, and the documents ``docs`` that hold it."""
    counted = docs.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str, terms: str) -> Column:
    """1 + floor(WHOLE * (count + 1) / (total + terms)), exact for every count that fits a long."""
    return F.expr(f"1 + (cast({count} + 1 as decimal(20, 0)) * {WHOLE}) div ({total} + {terms})")


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    if total + terms >= (1 << 62) // WHOLE:
        counts = counts.astype(object)
    return (1 + WHOLE * (counts + 1) // (total + terms)).astype(np.int64)


def _distance(p: np.ndarray, q: np.ndarray) -> int:
    return int(((p - q) * (p - q) // q).sum())


def _priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances both ways between the two sources of each row, over the terms of one range."""
    for batch in batches:
        values = []
        numbers = batch.select(["terms", "range_terms", "total_a", "total_b"]).to_pydict()
        arrays = [batch.column(name) for name in ("ids_a", "counts_a", "ids_b", "counts_b")]
        for row, (terms, size, total_a, total_b) in enumerate(zip(*numbers.values())):
            ids_a, counts_a, ids_b, counts_b = (a[row].values.to_numpy(zero_copy_only=False) for a in arrays)
            if len(ids_a) > len(ids_b):  # search the longer array for the terms of the shorter one
                at = np.searchsorted(ids_a, ids_b)
                in_b = np.flatnonzero(np.take(ids_a, at, mode="clip") == ids_b) if len(ids_b) else at
                in_a = at[in_b]
            else:
                at = np.searchsorted(ids_b, ids_a)
                in_a = np.flatnonzero(np.take(ids_b, at, mode="clip") == ids_a) if len(ids_a) else at
                in_b = at[in_a]
            a, b = _shares(counts_a, total_a, terms), _shares(counts_b, total_b, terms)
            rest_a, rest_b = (_shares(np.zeros(1, np.int64), total, terms) if terms else np.ones(1, np.int64)
                              for total in (total_a, total_b))
            only_a, only_b = np.delete(a, in_a), np.delete(b, in_b)
            absent = size - len(in_a) - len(only_a) - len(only_b)
            values.append([_distance(x[0], y[0]) + _distance(x[1], y[2]) + _distance(x[2], y[1]) + absent * _distance(x[2], y[2])
                           for x, y in (((a[in_a], only_a, rest_a), (b[in_b], only_b, rest_b)),
                                        ((b[in_b], only_b, rest_b), (a[in_a], only_a, rest_a)))])
        both = np.array(values, np.int64).reshape(-1, 2)
        yield pa.record_batch([batch.column("lang"), batch.column("source_a"), batch.column("source_b"),
                               pa.array(both[:, 0]), pa.array(both[:, 1])], names=["lang", "source_a", "source_b", "a_to_b", "b_to_a"])


def divergence(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language in ``docs`` (``text``, ``lang``, ``source``).

    Null texts, languages and sources count as empty strings, and every row is a
    document of its own, repeated ones too.  Only A-Z are lower-cased.  A
    language keeps the terms that at least three of its documents hold.  A share p
    of a term is 1 + floor(WHOLE * (count + 1) / (all counts + kept terms)), and a
    source's distance from shares q is the sum of floor((p - q)^2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (value
    downwards, then item).  Part ``pair`` has every other source of the language
    with the distance from it, 0 if the language keeps no terms.  Part ``term`` has the up
    to 200 terms that the source uses most above the language's own share.
    Other columns are ignored, and no documents give no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = saved(_term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= LEAST_DOCUMENTS)
    kept = saved(kept.select("lang", "term", "lang_n"), "kept-terms")
    langs = saved(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")), "languages")
    if langs.count() <= FEW_LANGUAGES:  # else the join splits the terms of a large language by itself
        langs = F.broadcast(langs)
    ranged = kept.join(langs, "lang").withColumn(
        "range", F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / RANGE_TERMS)))
    ranged = ranged.withColumn("id", F.row_number().over(Window.partitionBy("lang", "range").orderBy("term")))
    used = saved(counts.drop("docs").join(ranged, ["lang", "term"]), "used-terms")

    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = saved(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                    .withColumn("total", F.coalesce("total", F.lit(0))), "sources")

    above = (used.join(sources, ["lang", "source"])
             .withColumns({"p": _share("n", "total", "terms"), "q": _share("lang_n", "lang_total", "terms")})
             .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                    F.expr("((p - q) * (p - q)) div q").alias("value")))

    ranges = sources.select("lang").distinct().join(
        ranged.groupBy("lang", "range", "terms").agg(F.count("*").alias("range_terms")), "lang", "left").na.fill(0)
    arrays = used.groupBy("lang", "source", "range").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("used"))
    held = saved(sources.join(ranges, "lang").join(arrays, ["lang", "source", "range"], "left").select(
        "lang", "range", "terms", "range_terms", "source", "total",
        F.coalesce("used.id", F.array().cast("array<int>")).alias("ids"),
        F.coalesce("used.n", F.array().cast("array<long>")).alias("counts")), "source-terms")
    sides = [held.select("lang", "range", *(["terms", "range_terms"] if side == "a" else []),
                         *[F.col(c).alias(f"{c}_{side}") for c in ("source", "total", "ids", "counts")]) for side in "ab"]
    priced = sides[0].join(sides[1], ["lang", "range"]).where("source_a < source_b").drop("range").mapInArrow(
        _priced, "lang string, source_a string, source_b string, a_to_b long, b_to_a long")
    priced = priced.groupBy("lang", "source_a", "source_b").agg(F.sum("a_to_b").alias("a_to_b"), F.sum("b_to_a").alias("b_to_a"))
    ways = F.array(F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item"), F.col("a_to_b").alias("value")),
                   F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item"), F.col("b_to_a").alias("value")))
    apart = priced.select("lang", F.explode(ways).alias("way")).select(
        "lang", "way.source", F.lit("pair").alias("part"), "way.item", "way.value")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return apart.withColumn("rank", place).union(above.withColumn("rank", place).where(F.col("rank") <= MOST_TERMS))


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between all sources of the documents, and the terms that set each source apart."""
    return divergence(read_table(spark, tables_dir, "documents"))
