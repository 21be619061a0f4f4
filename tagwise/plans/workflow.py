"""The end-to-end run: ingest, classify, associate, recommend, resumable.

Each attempt at a stage writes into a new folder under the run root and, only
when it has finished, records that folder in a completion marker.  A run that
starts again skips stages with a marker and starts the first unfinished one
afresh, so partial output of a stopped attempt is never read, and outputs equal
those of an uninterrupted run.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tagwise.plans import association, ingest, tags, trees
from tagwise.plans import evaluation as ev
from tagwise.plans import neighbours as nb
from tagwise.plans.features import FEATURE_TABLES, path_exists
from tagwise.session import shared_root
from tagwise.sources.tables import RAW_TABLES, read_table, read_tables

STAGES = ["ingest", "classify", "associate", "recommend"]

#: The neighbourhood models whose top-10 lists the recommend stage reports.
REPORTS = [("user", "cosine", "basic"), ("user", "pearson", "means"),
           ("item", "cosine", "basic"), ("item", "pearson", "means")]


def stage_dir(spark: SparkSession, root: str, position: int) -> str:
    """The folder with the output of a finished stage."""
    return spark.read.parquet(marker(root, position)).first()["folder"]


def marker(root: str, position: int) -> str:
    return f"{root}/_finished/stage-{position}"


def run_stage(spark: SparkSession, position: int, tables_dir: str, root: str, out: str) -> None:
    """Run one stage into the new folder ``out``."""
    clean = stage_dir(spark, root, 1) if position > 1 else out
    if position == 1:
        ingest.quarantine_bad_rows(spark, read_tables(spark, tables_dir, RAW_TABLES), out)
    elif position == 2:
        tables = read_tables(spark, clean, [t for t in FEATURE_TABLES if t != "pro_list"])
        tables["pro_list"] = read_table(spark, tables_dir, "pro_list")
        trees.classify_mentors(spark, tables, out)
    elif position == 3:
        association.mine_tag_associations(spark, tags.load_rating_inputs(spark, clean), out)
    else:
        # The stage before has rated the same clean tables.
        rated = stage_dir(spark, root, 3)
        top = tags.materialized_top(spark.read.parquet(f"{rated}/tag_score"))
        ratings = nb.model_ratings(spark.read.parquet(f"{rated}/partial_user_item_rating")).repartition("user").cache()
        users, tag_ids = nb.target_users(ratings), nb.target_tags(ratings, top)
        for axis, measure, model in REPORTS:
            targets = users if axis == "user" else tag_ids
            best = nb.top_n(nb.knn_model(ratings, axis, measure, model, targets), axis)
            key, other, labels = (("user", "tag_id", ("User", "Item")) if axis == "user"
                                  else ("tag_id", "user", ("Item", "User")))
            ev.write_report(ev.top_n_report_lines(best, key, other, *labels),
                            f"{out}/knn_{model}_{axis}_{measure}.txt")


def run_all(spark: SparkSession, tables_dir: str, root: str, stop_after: int | None = None) -> DataFrame:
    """Run the stages not yet finished under ``root``; returns (position, stage, finished).

    ``stop_after`` ends the run after that stage, as a stop would.
    """
    for position in range(1, len(STAGES) + 1):
        if stop_after is not None and position > stop_after:
            break
        if path_exists(spark, marker(root, position)):
            continue
        out = f"{root}/stage-{position}-{STAGES[position - 1]}/{uuid.uuid4().hex[:12]}"
        run_stage(spark, position, tables_dir, root, out)
        spark.createDataFrame([(position, STAGES[position - 1], out)], "position int, stage string, folder string") \
            .write.mode("overwrite").parquet(marker(root, position))
    rows = [(p, STAGES[p - 1], path_exists(spark, marker(root, p))) for p in range(1, len(STAGES) + 1)]
    return spark.createDataFrame(rows, "position int, stage string, finished boolean")


def unfinished_root(spark: SparkSession, tables_dir: str) -> str:
    """The root of the latest run over ``tables_dir`` if it has not finished, else of a new one."""
    base = f"{shared_root(spark)}/run-all-{hashlib.sha256(tables_dir.encode()).hexdigest()[:12]}"
    number = 1
    while path_exists(spark, marker(f"{base}-{number}", len(STAGES))):
        number += 1
    return f"{base}-{number}"


def run_all_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``tables_dir``, going on where a stopped run left off."""
    return run_all(spark, tables_dir, unfinished_root(spark, tables_dir))
