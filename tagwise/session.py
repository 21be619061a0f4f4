"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

#: Settings every session of this package benefits from: adaptive execution
#: re-plans joins and coalesces partitions at run time, and splits skewed
#: join partitions, which matters because one mentor writes a tenth of all
#: answers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tagwise",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (it must
    be visible to every executor).  When the setting is absent the session's
    warehouse folder is used instead, which is shared storage on any cluster
    that has a metastore.  The value is also registered as the checkpoint
    folder of the Spark context when none is registered yet.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_tagwise")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never used folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint(df, eager: bool = True):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    shared_root(spark)
    return df.checkpoint(eager=eager)


def side_by_side(fn, items, workers: int = 4) -> list:
    """Apply ``fn`` to every item from a few threads of the Spark driver; results keep item order.

    Each call submits its own Spark jobs, and Spark runs jobs from different
    threads at once, so small jobs overlap instead of queueing.
    """
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return list(pool.map(fn, items))
