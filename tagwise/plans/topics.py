"""Tags as topics: merging tags of one name, and suggesting new tags by mined rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.scalars import plain_name
from tagwise.operators.topk import top_n_per_group
from tagwise.plans import association, tags
from tagwise.session import new_run_folder
from tagwise.sources.tables import read_tables, table_path

LINKS = ["tag_mentor", "tag_mentee", "tag_question"]
SUGGESTIONS = 10


def merged_tags(tag: DataFrame) -> DataFrame:
    """(id, name, merged_ids): one row per topic, the lowest id with its own name.

    Names are one topic if they differ only in case or outer white space;
    tags without a name stay apart.
    """
    topic = F.coalesce(plain_name(F.col("name")), F.lit(""))
    alone = F.when(topic == "", F.col("id"))
    return (tag.groupBy(topic.alias("_topic"), alone.alias("_alone"))
            .agg(F.min("id").alias("id"), F.min_by("name", "id").alias("name"), F.sort_array(F.collect_set("id")).alias("_ids"))
            .select("id", "name", F.array_remove("_ids", F.col("id")).alias("merged_ids")))


def merge_tags(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the merged tags and their links under ``out_dir``; return each tag with its distinct members.

    Links of absorbed tags move to the surviving id, each pair once; links
    to unknown tags are written as they are.
    """
    merged_tags(tables["tag"]).write.parquet(table_path(out_dir, "tag"))
    tag = spark.read.parquet(table_path(out_dir, "tag"))
    moved = tag.select(F.col("id").alias("_survivor"), F.explode("merged_ids").alias("tag_id"))
    links = {}
    for name in LINKS:
        columns = tables[name].columns
        (tables[name].join(moved, "tag_id", "left").withColumn("tag_id", F.coalesce("_survivor", "tag_id"))
         .select(*columns).distinct().write.parquet(table_path(out_dir, name)))
        links[name] = spark.read.parquet(table_path(out_dir, name))
    counts = tags.tag_counts(tag, **links).drop("score", "tag_name")
    return tag.withColumnsRenamed({"id": "tag_id", "name": "tag_name"}).join(counts, "tag_id").select(
        "tag_id", "tag_name", "merged_ids", "num_mentor", "num_mentee", "num_question")


def suggest_tags(ratings: DataFrame, rules: DataFrame, n: int = SUGGESTIONS) -> DataFrame:
    """(user, rank, tag_id, confidence, lift): up to ``n`` new tags that rules imply for each user.

    A rule applies if the user rated all its antecedents but not its single
    consequent; a tag counts with its most confident rule.  Users with equal
    sets of tags share one row until the end, and a set meets only the rules
    whose first antecedent it holds.
    """
    users = association.baskets(ratings)
    single = rules.where(F.size("consequents") == 1).select(
        F.col("antecedents")[0].alias("first"), "antecedents", F.col("consequents")[0].alias("tag_id"), "confidence", "lift")
    applying = (users.select("items").distinct().select("items", F.explode("items").alias("first")).join(single, "first")
                .where((F.size(F.array_except("antecedents", "items")) == 0) & ~F.array_contains("items", F.col("tag_id"))))
    implied = applying.groupBy("items", "tag_id").agg(F.max(F.struct("confidence", "lift")).alias("rule")).select(
        "items", "tag_id", "rule.confidence", "rule.lift")
    best = top_n_per_group(implied, ["items"], [F.col("confidence").desc(), F.col("tag_id").asc()], n)
    return users.join(best, "items").select("user", "rank", "tag_id", "confidence", "lift")


# ---------------------------------------------------------------- jobs on a tables folder

def run_merge_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_tags(spark, read_tables(spark, tables_dir, ["tag", *LINKS]), new_run_folder(spark, "merged-tags"))


def run_suggest_tags_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = tags.run_user_item_rating(spark, tables_dir)
    return suggest_tags(ratings, association.run_association_rules(spark, tables_dir))
