"""Shards of near-equal bytes by sampled splitters.

Rows are ordered by a key.  A sample in which large rows weigh more gives
quantile boundaries, which cut the keys into many small ranges; a range that
turns out overfull, such as one hot key, is subdivided by a hash of the row's
id.  Exact bytes of the ranges then place every row on one line of bytes, and
equal stretches of that line are the shards.  No task ever holds more than one
range, and only the boundaries reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.llm.tables import read_table, saved

#: Ranges per shard, and sampled rows per range.
RANGES, SAMPLES = 8, 32
#: Rows in a range beyond which it is subdivided.
MOST_ROWS = 1_000_000
#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Share of a shard up to which rows with equal keys stay in one shard.
TOGETHER = 0.01


def boundaries(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Quantiles of the keys by bytes, from a sample in which a row's chance grows with its size."""
    chance = F.col("size") * F.lit(ranges * SAMPLES / total)
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(drawn < chance).select("key", F.greatest(chance, F.lit(1.0)).alias("weight"))
    upto = F.sum("weight").over(Window.orderBy("key"))
    whole = F.sum("weight").over(Window.partitionBy())
    cuts = (sample.select("key", F.floor(upto * ranges / whole).alias("quantile"))
            .groupBy("quantile").agg(F.min("key").alias("key")).select("key").distinct().orderBy("key"))
    return [row.key for row in cuts.collect()]


def assign_shards(docs: DataFrame, shards: int = 40, key: Column | None = None) -> DataFrame:
    """Shard and place in it for every row of ``docs`` (``doc_id``, ``text``).

    ``key`` is a long column to order rows by; by default a hash of the text,
    so that equal texts lie side by side.  Rows with equal keys share a shard
    if together they take at most ``TOGETHER`` of it.  Returns ``doc_id``,
    ``size`` (UTF-8 bytes of the text, none if null, plus 16), ``text_crc32``,
    ``shard`` from 0 and ``slot``, the row's gapless place in its shard.
    Null ids, repeated rows and ties are rows like any other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        F.col("doc_id").alias("id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.xxhash64(text) if key is None else key, F.lit(0)).cast("long").alias("key")), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES
    cuts = F.array(*map(F.lit, boundaries(rows, total, ranges))).cast("array<long>")
    rows = rows.withColumn("range", F.size(F.filter(cuts, lambda cut: cut <= F.col("key"))))
    fill = rows.groupBy("range").agg(F.greatest(
        F.ceil(F.count("*") / MOST_ROWS), F.floor(F.sum("size") * ranges / (2 * total)), F.lit(1)).alias("pieces"))
    rows = rows.join(fill, "range").withColumn("piece", F.pmod(F.xxhash64("id", "range"), F.col("pieces"))).drop("pieces")

    line = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("range", "piece").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).select(
        "range", "piece", F.coalesce(F.sum("rows").over(line), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(line), F.lit(0)).alias("bytes_before"))
    piece = Window.partitionBy("range", "piece")
    order = piece.orderBy("key", "id", "text_crc32", "size")
    alike = F.sum("size").over(Window.partitionBy("range", "piece", "key"))
    upto_key = F.sum("size").over(piece.orderBy("key"))
    upto_row = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    middle = F.when(alike <= F.lit(TOGETHER * total / shards), upto_key - alike / 2).otherwise(upto_row - F.col("size") / 2)
    placed = saved(rows.withColumns({"middle": middle, "place": F.row_number().over(order) - 1})
                   .join(starts, ["range", "piece"])
                   .select("id", "size", "text_crc32", (F.col("rows_before") + F.col("place")).alias("place"),
                           F.least(F.floor((F.col("bytes_before") + F.col("middle")) * shards / total),
                                   F.lit(shards - 1)).cast("int").alias("shard")), "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(firsts, "shard").select(
        F.col("id").alias("doc_id"), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 40) -> None:
    """Write ``docs`` to ``folder``, one subfolder for each shard, rows in the order of their slots."""
    places = assign_shards(docs, shards).select("doc_id", "shard", "slot")
    (docs.join(places, "doc_id").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .drop("slot").write.partitionBy("shard").parquet(folder))


def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return assign_shards(read_table(spark, tables_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
