"""Decision trees predicting the pro label from mentor features.

Two presets: a Gini tree over all ten features (depth at most 5, at least 10
mentors per node) and an entropy tree over nine features without ``age``
(depth at most 4, at least 9 mentors per node).  Both train on every mentor
with missing features read as 0, using MLlib's distributed tree learner.

A fitted tree is returned as a node table: node id, parent, depth, split
feature and threshold (values at or below the threshold go left), impurity,
rows and pro rows, and the majority class ('PRO' or 'normal', ties
'normal').  The table is read from the model as saved by MLlib; a tree of
depth d has fewer than 2^(d+1) nodes, so the driver-side walk that derives
parents and depths handles a bounded list.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.plans import features as feat
from tagwise.session import checkpoint, new_run_folder, side_by_side
from tagwise.sources.tables import read_tables

PRESETS = {
    "gini": {"impurity": "gini", "max_depth": 5, "min_rows": 10, "features": feat.FEATURES},
    "entropy": {"impurity": "entropy", "max_depth": 4, "min_rows": 9,
                "features": [c for c in feat.FEATURES if c != "age"]},
}

#: Tells the learner that there are two classes, also where the rows hold one.
CLASSES = {"ml_attr": {"type": "nominal", "vals": ["normal", "PRO"]}}

NODE_SCHEMA = ("tree string, node_id int, parent_id int, depth int, feature string, "
               "threshold double, impurity double, rows bigint, pro_rows bigint, prediction string")


def labelled_vectors(features: DataFrame, preset: str) -> DataFrame:
    """(label, features) of every mentor, as the learner takes them."""
    return feat.feature_vectors(features, PRESETS[preset]["features"]).select(
        F.col("label").alias("label", metadata=CLASSES), array_to_vector("features").alias("features"))


def fit_tree(features: DataFrame, preset: str, seed: int = 0, max_bins: int = 256):
    """Fit one preset tree on the mentor feature table; returns (model, feature names)."""
    p = PRESETS[preset]
    data = labelled_vectors(features, preset)
    dt = DecisionTreeClassifier(labelCol="label", featuresCol="features", impurity=p["impurity"],
                                maxDepth=p["max_depth"], minInstancesPerNode=p["min_rows"],
                                maxBins=max_bins, seed=seed)
    return dt.fit(data), p["features"]


def impurity_of(normal: int, pro: int, measure: str) -> float:
    """Gini or base-2 entropy of a node's two class counts."""
    total = normal + pro
    shares = [c / total for c in (normal, pro)] if total else [0.0, 0.0]
    if measure == "gini":
        return 1.0 - sum(p * p for p in shares)
    return -sum(p * math.log2(p) for p in shares if p > 0) + 0.0


def node_table(spark: SparkSession, model, names: list[str], tree: str, model_path: str) -> DataFrame:
    """The saved model's nodes as (tree, node_id, parent_id, depth, feature, threshold, ...).

    Impurity is recomputed from each node's class counts (the saved value
    is -1 on some leaves).
    """
    model.write().overwrite().save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "id", "impurity", "impurityStats", "leftChild", "rightChild",
        F.col("split.featureIndex").alias("fi"),
        F.col("split.leftCategoriesOrThreshold").alias("thr")).collect()
    by_id = {r["id"]: r for r in nodes}
    children = {c for r in nodes for c in (r["leftChild"], r["rightChild"]) if c >= 0}
    root = next(i for i in by_id if i not in children)
    rows, stack = [], [(root, None, 0)]
    while stack:
        nid, parent, depth = stack.pop()
        r = by_id[nid]
        counts = list(r["impurityStats"]) + [0.0, 0.0]
        normal, pro = int(round(counts[0])), int(round(counts[1]))
        leaf = r["leftChild"] < 0
        rows.append((tree, int(nid), parent, depth, None if leaf else names[r["fi"]],
                     None if leaf else float(r["thr"][0]),
                     impurity_of(normal, pro, PRESETS[tree]["impurity"]),
                     normal + pro, pro, "PRO" if pro > normal else "normal"))
        if not leaf:
            stack += [(r["rightChild"], int(nid), depth + 1), (r["leftChild"], int(nid), depth + 1)]
    return spark.createDataFrame(rows, NODE_SCHEMA)


def tree_nodes(spark: SparkSession, features: DataFrame, preset: str, out_dir: str) -> DataFrame:
    """Fit a preset tree, save the model and its node table under ``out_dir``; return the nodes."""
    model, names = fit_tree(features, preset)
    nodes = node_table(spark, model, names, preset, f"{out_dir}/{preset}_model")
    nodes.write.mode("overwrite").parquet(f"{out_dir}/{preset}_nodes")
    return spark.read.parquet(f"{out_dir}/{preset}_nodes")


def classify_mentors(spark: SparkSession, tables: dict, out_dir: str) -> DataFrame:
    """Whole classification job: labels, flags, feature export, both trees; returns all nodes."""
    labels = feat.clean_id_list(tables["pro_list"])
    stored = feat.insert_ignore(spark, f"{out_dir}/pro", labels, ["id"])
    flagged = feat.flag_pro_mentors(tables["mentor"], stored)
    flagged.write.mode("overwrite").parquet(f"{out_dir}/mentor")
    mentor = spark.read.parquet(f"{out_dir}/mentor").drop("pro_mentor")
    features = feat.mentor_features(mentor, stored, tables["answer"], tables["mentoring_group"],
                                    tables["group_membership"], tables["email"], tables["tag_mentor"])
    features = feat.scan_csv_inferred(spark, feat.write_csv(features, f"{out_dir}/mentor_features.csv")).na.fill(0)
    features = features.select([F.col(c).cast("double") if c != "id" else F.col(c)
                                for c in features.columns])
    gini = tree_nodes(spark, features, "gini", out_dir)
    entropy = tree_nodes(spark, features, "entropy", out_dir)
    return gini.unionByName(entropy)


def cross_validate_trees(features: DataFrame, folds: int = 5, seed: int = 0) -> DataFrame:
    """Right and wrong predictions of both trees on mentors that they were not fitted on.

    A mentor's fold follows from a hash of the id, so both trees see the same
    folds and rows of one id stay together.  Returns one row per tree and
    fold; an empty fold has counts of 0 and no accuracy.  Where all mentors
    lie in one fold, nothing is left to learn from and all count as normal.
    """
    dealt = checkpoint(features.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(folds)).cast("int")))

    def judge(run: tuple[str, int]) -> DataFrame:
        preset, fold = run
        seen, unseen = dealt.where(F.col("fold") != fold), labelled_vectors(dealt.where(F.col("fold") == fold), preset)
        if seen.isEmpty():
            scored = unseen.withColumn("prediction", F.lit(0.0))
        else:
            scored = fit_tree(seen, preset, seed)[0].transform(unseen)
        says_pro, is_pro = F.col("prediction") == 1, F.col("label") == 1
        return scored.agg(
            F.count_if(says_pro & is_pro).alias("true_pro"), F.count_if(says_pro & ~is_pro).alias("false_pro"),
            F.count_if(~says_pro & ~is_pro).alias("true_normal"), F.count_if(~says_pro & is_pro).alias("false_normal"),
            F.avg((says_pro == is_pro).cast("double")).alias("accuracy")
        ).select(F.lit(preset).alias("tree"), F.lit(fold).alias("fold"), "*")

    return reduce(DataFrame.unionByName, side_by_side(judge, [(p, fold) for p in PRESETS for fold in range(folds)]))


def score_mentors(features: DataFrame) -> DataFrame:
    """Share of labelled mentors in the leaf where each preset tree puts a mentor: gini_share and entropy_share.

    Unlabelled mentors with a high share look like pros.  The Gini tree is fitted
    as a regression on the label, whose variance is half the Gini impurity: the
    splits are the same, but leaves stay apart where they differ in their share
    only.  The entropy tree joins neighbouring leaves of the same majority.
    """
    rows = checkpoint(features)
    if rows.isEmpty():
        return rows.select("id", "pro_mentor", F.lit(0.0).alias("gini_share"), F.lit(0.0).alias("entropy_share"))
    p = PRESETS["gini"]
    gini = DecisionTreeRegressor(maxDepth=p["max_depth"], minInstancesPerNode=p["min_rows"], maxBins=256, seed=0,
                                 predictionCol="gini_share").fit(labelled_vectors(rows, "gini"))
    entropy, _ = fit_tree(rows, "entropy")

    def with_vector(df: DataFrame, preset: str) -> DataFrame:
        values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in PRESETS[preset]["features"]]
        return df.withColumn("features", array_to_vector(F.array(*values)))
    scored = entropy.transform(with_vector(gini.transform(with_vector(rows, "gini")), "entropy"))
    return scored.select("id", "pro_mentor", "gini_share", vector_to_array("probability")[1].alias("entropy_share"))


# ---------------------------------------------------------------- jobs on a tables folder

def run_tree_gini(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree_nodes(spark, feat.run_mentor_features(spark, tables_dir), "gini",
                      new_run_folder(spark, "tree-gini"))


def run_tree_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree_nodes(spark, feat.run_mentor_features(spark, tables_dir), "entropy",
                      new_run_folder(spark, "tree-entropy"))


def run_classify_mentors(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir, feat.FEATURE_TABLES)
    return classify_mentors(spark, tables, new_run_folder(spark, "classify"))


def run_cross_validate_mentor_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_validate_trees(feat.run_mentor_features(spark, tables_dir))


def run_score_mentors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_mentors(feat.run_mentor_features(spark, tables_dir))
