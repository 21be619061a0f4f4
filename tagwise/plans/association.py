"""Frequent tag sets and association rules over users' rated tags.

Each user with partial ratings becomes a basket: the set of top tags the user
rated.  Frequent itemsets are mined with Spark's parallel FP-growth; the
support threshold is applied on exact counts (``count * 100 >= N`` for 1%),
never on a rounded fraction.  Rules split every frequent set of two or more
tags into all non-empty antecedent/consequent pairs (consequents of any
size, unlike the built-in rule generator, which emits single-item
consequents only), and carry support, confidence, lift, leverage and
conviction.

Plan shape.  Rule candidates are generated per itemset by exploding bit
masks (``2^k - 2`` splits for a k-set; k is bounded by the largest basket),
then two joins on sorted array keys fetch the antecedent and consequent
counts.  Nothing is collected except the basket count N and, for the pivot,
the bounded list of top tag ids.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators.topk import top_k
from tagwise.plans import tags as tagplans
from tagwise.plans.features import write_csv
from tagwise.session import new_run_folder

MIN_SUPPORT = 0.01
TOP_RULES = 10

RULE_COLUMNS = ["antecedents", "consequents", "antecedent_support", "consequent_support",
                "support", "confidence", "lift", "leverage", "conviction"]


def baskets(ratings: DataFrame) -> DataFrame:
    """(user, items): each user's distinct rated tag ids, ascending; sizes ignored."""
    return ratings.groupBy("user").agg(F.sort_array(F.collect_set("tag_id")).alias("items"))


def min_count(n_baskets: int, min_support: float) -> int:
    """Smallest basket count c with c / N >= min_support, computed exactly."""
    frac = Fraction(str(min_support))
    return max(1, math.ceil(Fraction(n_baskets) * frac))


def frequent_itemsets(basket_df: DataFrame, min_support: float = MIN_SUPPORT,
                      n_baskets: int | None = None) -> DataFrame:
    """(items, count, support) for every set of tags in at least ``min_support`` of baskets."""
    n = basket_df.count() if n_baskets is None else n_baskets
    spark = basket_df.sparkSession
    if n == 0:
        return spark.createDataFrame([], "items array<bigint>, count bigint, support double")
    c = min_count(n, min_support)
    # FP-growth derives its own threshold as ceil(minSupport * N); aim between
    # c - 1 and c so floating error cannot move it, then filter on counts.
    fp = FPGrowth(itemsCol="items", minSupport=(c - 0.5) / n, minConfidence=1.0)
    model = fp.fit(basket_df.select("items"))
    sets = model.freqItemsets
    return (sets.where(F.col("freq") >= c)
            .select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint").alias("count"))
            .withColumn("support", F.col("count") / F.lit(float(n))))


def association_rules(itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0) -> DataFrame:
    """Every split of every frequent set into antecedent -> consequent, lift >= ``min_lift``.

    The lift test runs on counts, ``n(A u C) * N >= min_lift * n(A) * n(C)``.
    """
    n = float(n_baskets)
    k = F.size("items")
    # Bit i of the mask puts the i-th item on the antecedent side; masks run
    # from 1 to 2^k - 2 so neither side is empty.
    masks = (itemsets.where(k >= 2)
             .select("items", F.col("count").alias("n_ac"),
                     F.explode(F.expr("sequence(1, (1 << size(items)) - 2)")).alias("mask")))
    splits = masks.select(
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequents"), "n_ac")
    ante = itemsets.select(F.col("items").alias("antecedents"), F.col("count").alias("n_a"))
    cons = itemsets.select(F.col("items").alias("consequents"), F.col("count").alias("n_c"))
    rules = splits.join(ante, "antecedents").join(cons, "consequents")
    if min_lift == 1.0:
        rules = rules.where(F.col("n_ac") * F.lit(n_baskets) >= F.col("n_a") * F.col("n_c"))
    else:
        rules = rules.where(F.col("n_ac") * F.lit(n) >= F.lit(min_lift) * F.col("n_a") * F.col("n_c"))
    s_a, s_c, s_ac = F.col("n_a") / n, F.col("n_c") / n, F.col("n_ac") / n
    confidence = F.col("n_ac") / F.col("n_a")
    lift = (F.col("n_ac") * F.lit(n_baskets)).cast("double") / (F.col("n_a") * F.col("n_c")).cast("double")
    conviction = F.when(F.col("n_ac") == F.col("n_a"), F.lit(float("inf"))).otherwise(
        (F.lit(1.0) - s_c) / (F.lit(1.0) - confidence))
    return rules.select("antecedents", "consequents", s_a.alias("antecedent_support"),
                        s_c.alias("consequent_support"), s_ac.alias("support"),
                        confidence.alias("confidence"), lift.alias("lift"),
                        (s_ac - s_a * s_c).alias("leverage"), conviction.alias("conviction"))


def top_rules(rules: DataFrame, n: int = TOP_RULES) -> DataFrame:
    """The ``n`` rules of highest lift; ties by antecedents, then consequents."""
    ranked = top_k(rules, [F.col("lift").desc(), F.col("antecedents").asc(),
                           F.col("consequents").asc()], n)
    return ranked.select("rank", *RULE_COLUMNS)


def basket_matrix(ratings: DataFrame, item_ids: list) -> DataFrame:
    """One row per user, one 0/1 column per tag id (named by the id)."""
    return (ratings.groupBy("user").pivot("tag_id", item_ids)
            .agg(F.max(F.lit(1))).na.fill(0))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing an earlier copy there) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- jobs on a tables folder

def _partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagplans.partial_user_item_rating(**tagplans.load_rating_inputs(spark, tables_dir))


def mined_rules(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    b = baskets(_partial(spark, tables_dir)).cache()
    n = b.count()
    sets = frequent_itemsets(b, n_baskets=n).cache()
    return sets, association_rules(sets, n), n


def run_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets(_partial(spark, tables_dir))


def run_frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_itemsets(run_baskets(spark, tables_dir))


def run_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mined_rules(spark, tables_dir)[1]


def run_top_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rules(mined_rules(spark, tables_dir)[1])


def run_materialize_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_run_folder(spark, "baskets") + "/baskets"
    b = run_baskets(spark, tables_dir)
    materialize(b, path)
    # A second save replaces the first copy, as a rerun of the job would.
    return materialize(b, path)


def run_basket_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    partial = _partial(spark, tables_dir)
    ids = [r[0] for r in partial.select("tag_id").distinct().orderBy("tag_id").collect()]
    return basket_matrix(partial, ids)


def csv_ready(df: DataFrame) -> DataFrame:
    """Array columns joined by spaces so the rows can be written as CSV."""
    cols = [F.array_join(F.col(f.name).cast("array<string>"), " ").alias(f.name)
            if f.dataType.typeName() == "array" else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def mine_tag_associations(spark: SparkSession, tables: dict, out_dir: str,
                          min_support: float = MIN_SUPPORT, n_top: int = TOP_RULES) -> DataFrame:
    """Whole association job; writes its exports under ``out_dir`` and returns the top rules.

    Exports: ``tag_score.csv``, ``partial_user_item_rating.csv`` and
    ``top_rules.csv`` (CSV with header); ``tag_score``, ``partial_user_item_rating``, ``baskets`` and ``rules`` (Parquet).
    The rating stages are also registered as named views; the ranking and the partial ratings
    are computed once and their views read the saved tables.
    """
    tagplans.register_rating_views(spark, tables, lambda df, name: materialize(df, f"{out_dir}/{name}"))
    write_csv(spark.table("tag_score"), f"{out_dir}/tag_score.csv")
    partial = spark.table("partial_user_item_rating")
    write_csv(partial, f"{out_dir}/partial_user_item_rating.csv")
    saved = materialize(baskets(partial), f"{out_dir}/baskets")
    n = saved.count()
    sets = frequent_itemsets(saved, min_support, n_baskets=n)
    rules = materialize(association_rules(sets, n), f"{out_dir}/rules")
    best = top_rules(rules, n_top)
    write_csv(csv_ready(best), f"{out_dir}/top_rules.csv")
    return best


def run_mine_tag_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = tagplans.load_rating_inputs(spark, tables_dir)
    return mine_tag_associations(spark, tables, new_run_folder(spark, "associations"))
