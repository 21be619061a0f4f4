"""Versions of a set of tables that readers see all at once.

A load writes every table into a version of its own,
``<root>/<table>/version=<version>``.  One small new file with the time and the
name of the version publishes it, so a load that stops at any point leaves
the version before it in place.  Versions are never changed or removed; the
one published last is the current one.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.sources.files import names_in, write_new_file


#: The current version, as SQL over the lines of the published files.
CURRENT_VERSION = "substring_index(max(value), ' ', -1)"


@dataclass(frozen=True)
class Snapshot:
    """One version of the tables under ``root``, published or not."""
    root: str
    version: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/version={self.version}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


def published_folder(root: str) -> str:
    """The folder of the files that name the published versions."""
    return f"{root.rstrip('/')}/published"


def new_snapshot(root: str) -> Snapshot:
    """A version of its own, without tables so far."""
    return Snapshot(root, f"v-{uuid.uuid4().hex}")


def publish(spark: SparkSession, snapshot: Snapshot) -> None:
    """Make ``snapshot``, all of whose tables are written, the current version."""
    write_new_file(spark, f"{published_folder(snapshot.root)}/{snapshot.version}",
                   f"{time.time_ns():020d} {snapshot.version}\n")


def current_snapshot(spark: SparkSession, root: str) -> Snapshot | None:
    """The version published last; None before the first."""
    if not names_in(spark, published_folder(root)):
        return None
    version = spark.read.text(published_folder(root)).agg(F.expr(CURRENT_VERSION)).first()[0]
    return Snapshot(root, version) if version else None
