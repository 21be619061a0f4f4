"""Benchmark decontamination with one Aho-Corasick automaton over item words.

Items and documents are normalised alike: A-Z become lower case, and words are
runs of characters other than ASCII ones that are neither letter nor digit.
Ten consecutive words of an item that occur in a document are a hit.  The
automaton holds four words of every seven of an item, of which each ten
consecutive words hold four whole.  One scan of a document finds them; the windows
around them are then looked up, and hits are mapped back to the document's own characters.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.tables import read_table, saved
from tagwise.llm.words import LOWER_VALUES, hash_runs, runs, shingle_hashes, text_slices

#: Consecutive item words that count as contamination, and those of them that the automaton looks for.
WINDOW, ANCHOR = 10, 4
#: Bytes of item text that one automaton serves; larger benchmarks take several passes over the documents.
PASS_BYTES = 12 << 20

#: A word's number is spelled with three letters of 128 each, so that no node of the automaton has more children.
LETTERS, SPELLING = 128, 3

_KEPT = np.zeros(256, bool)
_KEPT[48:58] = _KEPT[65:91] = _KEPT[97:123] = _KEPT[128:] = True

_RANGES = {name: pa.list_(pa.struct([(a, pa.int64()), (b, pa.int64())]))
           for name, a, b in (("hits", "first", "last"), ("spans", "start", "end"))}
RESULT = ("n_words long, hits array<struct<first:long,last:long>>, items array<string>, "
          "spans array<struct<start:long,end:long>>")


class ItemIndex(NamedTuple):
    """What tasks need to find items: windows lie sorted by hash, each with the numbers of its items."""

    vocabulary: np.ndarray
    spellings: np.ndarray
    automaton: ahocorasick.Automaton
    windows: np.ndarray
    owners: np.ndarray
    names: list[str]


def _spellings(vocabulary: np.ndarray) -> np.ndarray:
    """Three letters for every word of the vocabulary; the first row stands for all other words."""
    number = np.arange(len(vocabulary) + 1)
    return np.stack([number // LETTERS ** i % LETTERS + LETTERS * i + 1 for i in range(SPELLING)], axis=1).astype("<u2")


def _spelled(words: np.ndarray, vocabulary: np.ndarray, spellings: np.ndarray) -> str:
    place = np.searchsorted(vocabulary, words)
    known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == words
    return spellings[np.where(known, place + 1, 0)].tobytes().decode("utf-16-le")


@lru_cache(maxsize=1)
def _index(items: Broadcast) -> ItemIndex | None:
    """Index of (name, text) rows, built once per worker process; None if they hold no words."""
    names = sorted({name for name, _ in items.value})
    numbers = {name: i for i, name in enumerate(names)}
    owner = np.array([numbers[name] for name, _ in items.value], np.int64)
    words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, offsets in text_slices(pa.array([text for _, text in items.value], pa.large_string())):
        starts, ends = runs(_KEPT[data], offsets)
        words.append(hash_runs(LOWER_VALUES[data], starts, ends))
        sizes.append(np.diff(np.searchsorted(starts, offsets)))
    words, bounds = np.concatenate(words), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    if not len(words):
        return None
    vocabulary = np.unique(words)
    spellings = _spellings(vocabulary)
    spelled = _spelled(words, vocabulary, spellings)
    patterns: dict[str, list[str]] = {}
    for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
        if b - a >= WINDOW:
            for k in range(a, b - ANCHOR + 1, WINDOW - ANCHOR + 1):
                patterns.setdefault(spelled[k * SPELLING:(k + ANCHOR) * SPELLING], [])
        elif b > a:
            patterns.setdefault(spelled[a * SPELLING:b * SPELLING], []).append(names[owner[i]])
    automaton = ahocorasick.Automaton()
    for pattern, whole_items in patterns.items():
        automaton.add_word(pattern, (len(pattern) // SPELLING, whole_items))
    automaton.make_automaton()
    windows, window_bounds = shingle_hashes(words, bounds, WINDOW)
    order = np.argsort(windows, kind="stable")
    return ItemIndex(vocabulary, spellings, automaton, windows[order], np.repeat(owner, np.diff(window_bounds))[order], names)


def _find(index: ItemIndex, words: np.ndarray, matches: list) -> tuple[np.ndarray, set[str]]:
    """Which words of a document lie in item windows, and the names of those items."""
    hit, names = np.zeros(len(words), bool), set()
    begins = np.zeros(len(words) + WINDOW, bool)
    for last, (size, whole_items) in matches:
        if whole_items:
            hit[last + 1 - size:last + 1] = True
            names.update(whole_items)
        if size == ANCHOR:
            begins[max(0, last + 1 - WINDOW):last + 2 - ANCHOR] = True
    begins = np.flatnonzero(begins[:max(0, len(words) - WINDOW + 1)])
    if len(begins):
        around = words[begins[:, None] + np.arange(WINDOW)].ravel()
        windows, _ = shingle_hashes(around, np.arange(0, len(around) + 1, WINDOW), WINDOW)
        low, high = (np.searchsorted(index.windows, windows, side) for side in ("left", "right"))
        found = high > low
        for i in range(WINDOW):
            hit[begins[found] + i] = True
        ranges = np.unique(np.stack([low[found], high[found]], axis=1), axis=0)
        names.update(index.names[i] for a, b in ranges for i in np.unique(index.owners[a:b]))
    return hit, names


def _scan(index: ItemIndex | None, texts: pa.Array) -> Iterator[tuple[int, list, list, list]]:
    """Number of words, hits, items and spans of every text."""
    for _, data, offsets in text_slices(texts):
        starts, ends = runs(_KEPT[data], offsets)
        bounds = np.searchsorted(starts, offsets).tolist()
        if index is None:
            yield from ((b - a, [], [], []) for a, b in zip(bounds, bounds[1:]))
            continue
        words = hash_runs(LOWER_VALUES[data], starts, ends)
        matches = defaultdict(list)
        for end, value in index.automaton.iter(_spelled(words, index.vocabulary, index.spellings)):
            last = end // SPELLING
            row = bisect_right(bounds, last) - 1
            if last + 1 - value[0] >= bounds[row]:  # else it runs over from the text before
                matches[row].append((last - bounds[row], value))
        for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
            hit, names = _find(index, words[a:b], matches[row]) if row in matches else (np.zeros(0, bool), ())
            if not names:
                yield b - a, [], [], []
                continue
            first, after = runs(hit, np.array([0, len(hit)]))
            begin = offsets[row]
            characters = np.concatenate([[0], np.cumsum((data[begin:offsets[row + 1]] & 0xC0) != 0x80)])
            yield (b - a, [{"first": x, "last": y - 1} for x, y in zip(first.tolist(), after.tolist())], sorted(names),
                   [{"start": x, "end": y} for x, y in zip(characters[starts[a + first] - begin].tolist(),
                                                           characters[ends[a + after - 1] - begin].tolist())])


def _passes(benchmark: DataFrame) -> list[Broadcast]:
    """The items as (name, text) rows, in parts of about ``PASS_BYTES``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").where(
        "item_id is not null and text is not null")
    parts = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) + 1
    part = F.pmod(F.xxhash64("name", "text"), F.lit(parts))
    return [benchmark.sparkSession.sparkContext.broadcast([tuple(row) for row in items.where(part == i).collect()])
            for i in range(parts)]


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in every row of ``docs`` (``doc_id``, ``text``).

    ``benchmark`` holds ``item_id`` and ``text``; an item of fewer than ten
    words, but not none, must occur whole.  Returns per row ``doc_id``, ``n_words``,
    ``hits`` (first and last word of every hit passage), ``items`` (ids of the
    items found, as strings, sorted) and ``spans`` (the passages' characters in
    the original text, end exclusive).  Null texts have no words; items with a
    null id are ignored.  Other columns are ignored.  Every row has a result of its own,
    also where ids are null or repeated.  A benchmark of over ``PASS_BYTES`` is
    searched in several passes, whose hits may overlap.
    """
    passes = _passes(benchmark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if len(passes) > 1:
        rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    kept = [c for c in rows.columns if c != "text"]

    def searched(items: Broadcast) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, hits, names, spans = zip(*_scan(_index(items), batch.column("text"))) if len(batch) else [()] * 4
                yield pa.record_batch({
                    **{c: batch.column(c) for c in kept}, "n_words": pa.array(n_words, pa.int64()),
                    "hits": pa.array(hits, _RANGES["hits"]), "items": pa.array(names, pa.list_(pa.string())),
                    "spans": pa.array(spans, _RANGES["spans"])})
        return rows.mapInArrow(scan, ", ".join([*(f"{c} long" for c in kept), RESULT]))
    found = searched(passes[0])
    if len(passes) == 1:
        return found
    for items in passes[1:]:
        found = found.union(searched(items))
    return found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items", "spans")]).drop("row")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Word counts, hit words and a digest of the items found, per document."""
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["last"]))))
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of the benchmark, whatever their ids; all columns stay."""
    def clean(items: Broadcast):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not hits for _, hits, _, _ in _scan(_index(items), batch.column("text"))], pa.bool_()))
        return keep
    first, *others = _passes(benchmark)
    kept = docs.mapInArrow(clean(first), docs.schema)
    for items in others:  # written in between, so that no two automata are in use at once
        kept = saved(kept, "clean-documents").mapInArrow(clean(items), docs.schema)
    return kept


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the benchmark in all documents."""
    return contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
