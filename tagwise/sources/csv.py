"""CSV sources: typed scans with malformed-line reporting, raw line splits, ratings.

Exports of the site are UTF-8 CSV with one header line, fields quoted when
they hold separators, quotes or line breaks, and NULL written as an empty
field (some exporters write the text ``None``).  Quoted fields may span
lines, so typed scans read each file whole (``multiLine``): files are the
unit of parallelism, and exports should be written as many files.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def csv_options(reader_or_writer):
    """The dialect shared by writers and readers: blanks kept, NULL as an empty field."""
    return (reader_or_writer.option("header", True).option("nullValue", "").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("encoding", "UTF-8"))


def write_csv_export(df: DataFrame, path: str) -> str:
    csv_options(df.write.mode("errorifexists")).option("emptyValue", '""').csv(path)
    return path


def scan_csv(spark: SparkSession, path: str, schema: T.StructType,
             null_tokens: tuple[str, ...] = ("None",)) -> DataFrame:
    """Read CSV with a declared schema, binding fields by position.

    Returns the schema's columns plus ``malformed``: true for a line whose
    values do not fit their types or whose field count differs (Spark's
    permissive mode routes it to the corrupt-record column); its other
    columns are then NULL.  Empty fields and ``null_tokens`` in string
    columns read as NULL.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    reader = csv_options(spark.read.schema(with_corrupt)).option("mode", "PERMISSIVE") \
        .option("columnNameOfCorruptRecord", CORRUPT).option("multiLine", True)
    # Spark refuses queries that read only the corrupt-record column from a raw
    # file, so the parsed rows are persisted once and every later query (such
    # as counting malformed lines) reads them.
    raw = reader.csv(path).persist(StorageLevel.MEMORY_AND_DISK)
    bad = F.col(CORRUPT).isNotNull()
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when((c == "") | c.isin(*null_tokens), F.lit(None)).otherwise(c)
        cols.append(F.when(bad, F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
    return raw.select(*cols, bad.alias("malformed"))


def scan_csv_texts(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True,
                   null_tokens: tuple[str, ...] = ("None",)) -> DataFrame:
    """Read CSV as text and convert every field to its type in ``schema``, binding fields by position.

    Adds ``_malformed``: NULL for a good line, else its fields, as text, if their number is
    wrong or a value does not fit its type; the other columns are then
    NULL.  Empty fields and ``null_tokens`` are NULL.  Fields may hold line breaks if ``multi_line`` is
    set, which reads each file in one task; without it, files are split.
    """
    texts = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(schema))]
                         + [T.StructField(CORRUPT, T.StringType())])
    raw = csv_options(spark.read.schema(texts)).option("mode", "PERMISSIVE").option("multiLine", multi_line) \
        .option("columnNameOfCorruptRecord", CORRUPT).option("columnPruning", False).csv(path)
    fields = [F.when((F.col(f"_{i}") != "") & ~F.col(f"_{i}").isin(*null_tokens), F.col(f"_{i}")) for i in range(len(schema))]
    values = [text.try_cast(f.dataType) for text, f in zip(fields, schema)]
    misfits = [text.isNotNull() & value.isNull() for text, value in zip(fields, values)]
    line = F.coalesce(CORRUPT, F.when(reduce(lambda a, b: a | b, misfits),
                                      F.concat_ws(",", *[F.coalesce(text, F.lit("")) for text in fields])))
    return raw.select(*[F.when(line.isNull(), value).alias(f.name) for value, f in zip(values, schema)],
                      line.alias("_malformed"))


def numbered_lines(spark: SparkSession, path: str, skip: str | None = None) -> DataFrame:
    """(line_no, line) for the physical lines of the files under ``path``, in file order.

    Lines equal to ``skip`` (a header) are left out before numbering.  Lines
    are numbered per file split (file name, split start, position in the
    split); split sizes, one row per split, give the offsets, so no task
    sees every line.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_f"), F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_m"), F.col("value").alias("line"))
    if skip is not None:
        text = text.where(F.col("line") != skip)
    positions = Window.partitionBy("_f", "_b").orderBy("_m")
    text = text.withColumn("_k", F.row_number().over(positions))
    splits = text.groupBy("_f", "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = splits.select("_f", "_b", (F.sum("_n").over(Window.orderBy("_f", "_b"))
                                         - F.col("_n")).alias("_o"))
    return (text.join(F.broadcast(offsets), ["_f", "_b"])
            .select((F.col("_o") + F.col("_k")).cast("bigint").alias("line_no"), "line"))


def split_raw_lines(spark: SparkSession, path: str, expected_fields: int, header: str) -> DataFrame:
    """Split every data line on every comma, quotes ignored, flagging wrong field counts."""
    data = numbered_lines(spark, path, skip=header).select(
        "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    fields = F.split(F.col("line"), ",", -1)
    return data.select("line_no", fields.alias("fields"), F.size(fields).alias("field_count"),
                       (F.size(fields) != expected_fields).alias("malformed"))


def scan_ratings(spark: SparkSession, path: str, scale: tuple[float, float] = (1.0, 10.0)) -> DataFrame:
    """(user, item, rating double) from a ``user,item,rating`` CSV; out-of-scale lines rejected."""
    raw = spark.read.option("header", True).schema("user string, item string, rating string").csv(path)
    value = F.col("rating").try_cast("double")
    return (raw.select("user", "item", value.alias("rating"))
            .where(F.col("rating").between(scale[0], scale[1])))
