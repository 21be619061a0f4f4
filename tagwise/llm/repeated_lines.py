"""Removal of passages that repeat across documents, by hashing lines of their own making.

Texts are normalised (A-Z to lower case, white space collapsed) and cut into
lines anew: a line ends after a word whose hash is the smallest of some ``WINDOW``
words in a row.  So a passage has the same lines inside wherever it was pasted and
however it was wrapped.  Digests of lines are grouped over all documents; the occurrence
with the smallest document id, then the first line, is kept.  Runs of later occurrences are
extended word by word to the true ends of the passage, and cut out if they are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.llm.tables import read_table, saved
from tagwise.llm.words import LOWER_VALUES, WORD_BYTES, hash_runs, mix, runs, texts_of

#: Words that a repeated passage must hold to be removed.
LEAST_WORDS = 50
#: Consecutive words of which the one with the smallest hash ends a line.  Every passage of
#: twice as many words holds a whole line.
WINDOW = 24

#: Passages, of 16 bytes each, that are few enough to send to every task.
FEW_PASSAGES = 500_000
#: Words whose hashes and lengths are kept together, to find the ends of passages.
PAGE = 64

#: Lines, and pages of words, which have no digest.
_LINES = "doc_id long, text_hash int, at long, digest long, words int, start long, length int, tokens binary"


def _slide(values: np.ndarray, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``WINDOW`` values in a row."""
    step = 1
    while 2 * step <= WINDOW:
        values, step = pick(values[:-step], values[step:]), 2 * step
    rest = WINDOW - step
    return pick(values[:-rest], values[rest:]) if rest else values


def _line_ends(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every word whether a line ends after it; the last word of a text always ends one."""
    ends = np.zeros(len(words), bool)
    if len(words) >= WINDOW:
        order = mix(words ^ np.uint64(0x5DEECE66D)) | np.uint64(1)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        least = np.where(text[WINDOW - 1:] == text[:len(text) - WINDOW + 1], _slide(order, np.minimum), np.uint64(0))
        edge = np.zeros(WINDOW - 1, np.uint64)
        ends = _slide(np.concatenate([edge, least, edge]), np.maximum) == order
        ends[1:] &= order[1:] != order[:-1]  # one word over and over is one line
    ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return ends


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in texts_of(batches):
        starts, ends = runs(WORD_BYTES[data], offsets)
        words, bounds = hash_runs(LOWER_VALUES[data], starts, ends), np.searchsorted(starts, offsets)
        last = np.flatnonzero(_line_ends(words, bounds))
        first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
        counts = last - first + 1
        place = np.arange(len(words)) - np.repeat(first, counts)
        powers = np.multiply.accumulate(np.full(int(counts.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[place])])
        digest = mix(sums[last + 1] - sums[first])
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        row = np.searchsorted(offsets, starts[first], "right") - 1
        base = characters[offsets[row]]
        begin, end = characters[starts], characters[ends]
        yield pa.record_batch([
            *_of_rows(rows, row), pa.array(first - bounds[row]), pa.array(digest.view(np.int64)), pa.array(counts.astype(np.int32)),
            pa.array(begin[first] - base), pa.array((end[last] - begin[first]).astype(np.int32)),
            pa.nulls(len(row), pa.binary())], names=_NAMES)

        # Per word 16 bits of its hash, the blanks before it and its length; 255 stands for more.
        tokens = np.zeros((len(words), 4), np.uint8)
        tokens[:, :2] = (words >> np.uint64(48)).astype(np.uint16)[:, None].view(np.uint8)
        tokens[1:, 2] = np.minimum(begin[1:] - end[:-1], 255)
        tokens[:, 3] = np.minimum(end - begin, 255)
        pages = -(-np.diff(bounds) // PAGE)
        row = np.repeat(np.arange(len(pages)), pages)
        number = np.arange(len(row)) - np.repeat(np.cumsum(pages) - pages, pages)
        edges = np.append(bounds[row] + number * PAGE, len(words))
        nothing = [pa.nulls(len(row), kind) for kind in (pa.int64(), pa.int32(), pa.int64(), pa.int32())]
        yield pa.record_batch([*_of_rows(rows, row), pa.array(number), *nothing, pa.Array.from_buffers(pa.binary(), len(row), [
            None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(tokens.tobytes())])], names=_NAMES)


_NAMES = ["doc_id", "text_hash", "at", "digest", "words", "start", "length", "tokens"]


def _of_rows(rows: pa.RecordBatch, row: np.ndarray) -> list[pa.Array]:
    return [rows.column("doc_id").take(pa.array(row)).cast(pa.int64()), rows.column("text_hash").take(pa.array(row))]


def _words_of(side: dict | None) -> np.ndarray:
    """The words that a side asked for, from its pages."""
    if side is None:
        return np.zeros((0, 4), np.uint8)
    pages = sorted(side["pages"], key=lambda page: page["at"])
    words = np.frombuffer(b"".join(page["tokens"] for page in pages), np.uint8).reshape(-1, 4)
    skipped = pages[0]["at"] * PAGE
    return words[max(side["first"], 0) - skipped:side["last"] - skipped]


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Words at the start of ``a`` that ``b`` starts with, too; very long words and blanks end the search."""
    size = min(len(a), len(b))
    unlike = (a[:size, :2] != b[:size, :2]).any(axis=1) | (a[:size, 2:] == 255).any(axis=1)
    return int(np.argmax(unlike)) if unlike.any() else size


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs with the words before and after them that the kept occurrence has as well."""
    for batch in batches:
        out = {"start": [], "end": [], "words": []}
        for start, end, words, sides in zip(*[batch.column(n).to_pylist() for n in ("start", "end", "words", "sides")]):
            sides = {side["side"]: side for side in sides}
            own, kept, after, kept_after = (_words_of(sides.get(n)) for n in ("own_before", "kept_before", "own_after", "kept_after"))
            before = own[:-1][::-1]
            n, m = _shared(before, kept[::-1]), _shared(after, kept_after)
            # Blanks lie before each word: the run's own count, those before the first shared word do not.
            lead = int(before[:n, 3].sum()) + int(own[-1, 2]) + int(before[:n - 1, 2].sum()) if n else 0
            out["start"].append(start - lead)
            out["end"].append(end + int(after[:m, 2:].sum(dtype=np.int64)))
            out["words"].append(words + n + m)
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), *[pa.array(v, pa.int64()) for v in out.values()]],
                              names=["doc_id", "text_hash", *out])


def _text_hash() -> Column:
    return F.hash(F.coalesce("text", F.lit("")))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that occur earlier in the collection.

    Returns ``doc_id``, ``text_hash``, ``start`` and ``end`` in characters (end exclusive) and
    ``words`` for every longest passage of at least ``least_words`` words.  Null
    texts have no words; rows with a null id are left alone.  A repeated row (equal id and text) counts once, so
    it changes nothing; different texts under one id are told apart by ``text_hash``.
    """
    key = ["doc_id", "text_hash"]
    table = saved(docs.where("doc_id is not null").select("doc_id", "text", _text_hash().alias("text_hash"))
                  .mapInArrow(_lines, _LINES), "lines", "zstd")
    lines = table.where("digest is not null").drop("tokens")
    place = F.struct(*key, "at")
    firsts = lines.groupBy("digest").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    later = (lines.join(firsts.drop("copies"), "digest").where(place != F.col("first")).drop("digest")
             .repartition(*key).dropDuplicates([*key, "at"]))
    run = F.col("at") + F.col("words") - F.sum("words").over(Window.partitionBy(*key).orderBy("at"))  # the same for lines in a row
    edge = F.struct("at", "first", F.col("words").alias("size"))
    found = saved(later.withColumn("run", run).groupBy(*key, "run")
                  .agg(F.min(edge).alias("a"), F.max(edge).alias("b"), F.min("start").alias("start"),
                       F.max(F.col("start") + F.col("length")).alias("end"), F.sum("words").alias("words"))
                  .where(F.col("words") + 2 * WINDOW > least_words).drop("run")
                  .withColumn("number", F.monotonically_increasing_id()), "line-runs")

    def side(name: str, of: str, word, first: int, last: int):
        """Ask for the words from ``first`` to ``last``, counted from ``word`` of a text."""
        return F.struct(F.lit(name).alias("side"), *[F.col(of + k).alias(k) for k in key],
                        (word + first).alias("first"), (word + last).alias("last"))
    sides = F.array(side("own_before", "", F.col("a.at"), -WINDOW, 1), side("kept_before", "a.first.", F.col("a.first.at"), -WINDOW, 0),
                    side("own_after", "", F.col("b.at") + F.col("b.size"), 0, WINDOW),
                    side("kept_after", "b.first.", F.col("b.first.at") + F.col("b.size"), 0, WINDOW))
    asked = found.select("number", F.explode(sides).alias("side")).select("number", "side.*").where("last > 0")
    number = F.explode(F.array_distinct(F.array(F.floor(F.greatest("first", F.lit(0)) / PAGE), F.floor((F.col("last") - 1) / PAGE))))
    pages = table.where("digest is null").select(*key, "at", "tokens").dropDuplicates([*key, "at"])
    near = (asked.withColumn("at", number).join(pages, [*key, "at"]).groupBy("number", "side", "first", "last")
            .agg(F.collect_list(F.struct("at", "tokens")).alias("pages"))
            .groupBy("number").agg(F.collect_list(F.struct("side", "first", "last", "pages")).alias("sides")))
    return found.join(near, "number").select(*key, "start", "end", "words", "sides").mapInArrow(
        _extended, "doc_id long, text_hash int, start long, end long, words long").where(F.col("words") >= least_words)


def _merged(spans):
    """Sorted ranges with those that meet made one."""
    def add(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without repeated passages, and what was removed.

    Adds ``removed``, the ranges cut out of the original text in order, and
    ``n_removed``; the other columns stay as they are.  Texts without repeated
    passages are unchanged.
    """
    spans = saved(repeated_passages(docs, least_words).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")).select("doc_id", "text_hash", _merged("spans").alias("removed")), "passages")
    if (spans.agg(F.sum(F.size("removed"))).first()[0] or 0) <= FEW_PASSAGES:
        spans = F.broadcast(spans)  # else texts are moved to their passages
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")
    hashed = docs.drop("removed", "n_removed").withColumn("_text_hash", _text_hash())
    joined = (hashed.join(spans.withColumnRenamed("text_hash", "_text_hash"), ["doc_id", "_text_hash"], "left").drop("_text_hash")
              .withColumn("removed", F.coalesce("removed", empty)))
    count = F.size("removed")

    def kept(i):
        """The text between two removed passages, without the blank after the first."""
        first = F.when(i == 0, F.lit(0)).otherwise(F.get("removed", i - 1)["end"] + 1)
        last = F.when(i == count, F.char_length("text")).otherwise(F.get("removed", i)["start"])
        return F.substr("text", (first + 1).cast("int"), F.greatest(last - first, F.lit(0)).cast("int"))
    rest = F.array_join(F.transform(F.sequence(F.lit(0), count), kept), "")
    return joined.withColumns({"text": F.when(count > 0, rest).otherwise(F.col("text")), "n_removed": count.cast("long")})


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 50 words or more that an earlier document holds."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "text", "removed", "n_removed")
