"""Rating statistics, similarities, baselines and neighbourhood recommenders.

Ratings are the partial user-tag ratings as ``(user, tag_id, rating)``.  A
neighbourhood model works on one *axis*: on the user axis the compared
entities are users and the scored "others" are tags; on the item axis the
roles swap.  Internally every model runs on generic columns ``(e, o, r)``
(entity, other, rating), so one plan serves both axes.

For a target entity ``e`` and an unrated other ``o``, the neighbours are the
entities that rated ``o``; the 40 most similar to ``e`` with positive
similarity are kept and their ratings combined:

* basic:    W(r)                                 fallback: global mean
* means:    mu_e + W(r - mu_e')                  fallback: mu_e
* zscore:   mu_e + sigma_e W((r - mu_e')/sigma_e')  fallback: mu_e
* baseline: b_eo + W(r - b_e'o)                  fallback: b_eo

where W is the similarity-weighted mean.  Similarities (cosine, Pearson,
mean squared difference) are computed from exact sums over co-rated
entries only.

Plan shape.  Target entities are a handful of ids (five), so the targets'
own ratings, their similarity rows on the item axis and the candidate list
on the user axis are all bounded; Spark's adaptive planner broadcasts them
after measuring them at run time.  Similarities of all pairs of tags use a salted
self-join; those of all pairs of users, which are far more, are computed block by
block (see :mod:`tagwise.plans.user_pairs`).
Per-candidate neighbour lists use ``row_number() <= 40``, which Spark limits
on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.functions.scalars import clip, rank_key, safe_div
from tagwise.operators.topk import top_n_per_group
from tagwise.plans import tags as tagplans
from tagwise.plans.user_pairs import user_pair_similarity
from tagwise.session import checkpoint

NEIGHBOURS = 40
TOP_N = 10
N_TARGETS = 5
SCALE = (1.0, 10.0)
REG_ITEM = 10.0
REG_USER = 15.0
BASELINE_ROUNDS = 10
MEASURES = ("cosine", "pearson", "msd")
MODELS = ("basic", "means", "zscore", "baseline")


# ---------------------------------------------------------------- inputs

def model_ratings(partial: DataFrame) -> DataFrame:
    """(user, tag_id, rating double) from partial ratings."""
    return partial.select("user", "tag_id", F.col("rating").cast("double").alias("rating"))


def oriented(ratings: DataFrame, axis: str) -> DataFrame:
    """Ratings as generic (e, o, r) for the given axis."""
    if axis == "user":
        return ratings.select(F.col("user").alias("e"), F.col("tag_id").alias("o"),
                              F.col("rating").alias("r"))
    if axis == "item":
        return ratings.select(F.col("tag_id").alias("e"), F.col("user").alias("o"),
                              F.col("rating").alias("r"))
    raise ValueError(f"axis must be 'user' or 'item', not {axis!r}")


def target_users(ratings: DataFrame, n: int = N_TARGETS) -> list[str]:
    """The ``n`` greatest user ids (byte order) among raters: a bounded list."""
    rows = ratings.select("user").distinct().orderBy(F.col("user").desc()).limit(n).collect()
    return [r[0] for r in rows]


def target_tags(ratings: DataFrame, top: DataFrame, n: int = N_TARGETS) -> list[int]:
    """The ``n`` rated tags with the best tag-score rank: a bounded list."""
    rated = ratings.select("tag_id").distinct()
    rows = (top.select("tag_id", "rank").join(rated, "tag_id", "left_semi")
            .orderBy("rank").limit(n).collect())
    return [r[0] for r in rows]


# ---------------------------------------------------------------- statistics

def global_stats(ratings: DataFrame) -> tuple[float, float]:
    """(mean, population deviation) of all ratings, as driver scalars."""
    row = ratings.agg(F.avg("rating"), F.stddev_pop("rating")).collect()[0]
    return float(row[0]), float(row[1] or 0.0)


def entity_stats(eor: DataFrame) -> DataFrame:
    """(e, n, mean, std) per entity, std population (0 for one rating)."""
    return eor.groupBy("e").agg(F.count(F.lit(1)).alias("n"), F.avg("r").alias("mean"),
                                F.stddev_pop("r").alias("std"))


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Rows per user, per tag and one for all ratings: n, mean, population std."""
    def side(axis):
        st = entity_stats(oriented(ratings, axis))
        return st.select(F.lit(axis).alias("axis"), F.col("e").cast("string").alias("id"),
                         "n", "mean", "std")
    overall = ratings.agg(F.lit("all").alias("axis"), F.lit("").alias("id"),
                          F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"),
                          F.stddev_pop("rating").alias("std"))
    return side("user").unionByName(side("item")).unionByName(overall)


# ---------------------------------------------------------------- similarities

def _similarity_from_sums(df: DataFrame) -> DataFrame:
    n, sx, sy = F.col("n_common"), F.col("sx"), F.col("sy")
    sxx, syy, sxy, sdd = F.col("sxx"), F.col("syy"), F.col("sxy"), F.col("sdd")
    cos_den = F.sqrt(sxx * syy)
    pear_den = F.sqrt((n * sxx - sx * sx) * (n * syy - sy * sy))
    return df.select(
        "*",
        safe_div(sxy, cos_den).alias("cosine"),
        F.when((n * sxx - sx * sx) <= 0, F.lit(0.0)).when((n * syy - sy * sy) <= 0, F.lit(0.0))
        .otherwise((n * sxy - sx * sy) / pear_den).alias("pearson"),
        (F.lit(1.0) / (F.lit(1.0) + sdd / n)).alias("msd"))


def _pair_sums(pairs: DataFrame) -> DataFrame:
    """Aggregate co-rating rows (e1, e2, x, y) into the sums behind every measure."""
    x, y = F.col("x"), F.col("y")
    return pairs.groupBy("e1", "e2").agg(
        F.count(F.lit(1)).alias("n_common"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"),
        F.sum((x - y) * (x - y)).alias("sdd"))


def all_pair_similarity(eor: DataFrame, rows_per_block: int = 1000,
                        blocks: int | None = None) -> DataFrame:
    """(e1, e2, n_common, sums..., cosine, pearson, msd) for every co-rated pair e1 < e2.

    The self-join on ``o`` is salted per key: an ``o`` rated by m entities is
    split into B = ceil(m / rows_per_block) hashed blocks on each side and
    its rows are copied B times, so every block pair meets in its own task
    and no task emits more than rows_per_block^2 pairs.
    Keys below the limit are not copied at all, and the copies made for hot
    keys are proportional to the pairs they emit.  ``blocks`` forces one
    block count for every key (for tests).
    """
    if blocks is not None:
        sized = eor.withColumn("_B", F.lit(blocks))
    else:
        per_key = eor.groupBy("o").agg(F.count(F.lit(1)).alias("_m"))
        sized = (eor.join(per_key, "o")
                 .withColumn("_B", F.greatest(F.lit(1), F.ceil(F.col("_m") / F.lit(rows_per_block))).cast("int"))
                 .drop("_m"))
    rng = F.sequence(F.lit(0), F.col("_B") - 1)
    block = F.pmod(F.xxhash64(F.col("e")), F.col("_B")).cast("int")
    left = sized.select(F.col("e").alias("e1"), "o", F.col("r").alias("x"),
                        block.alias("b1"), F.explode(rng).alias("b2"))
    right = sized.select(F.col("e").alias("e2"), "o", F.col("r").alias("y"),
                         F.explode(rng).alias("b1"), block.alias("b2"))
    pairs = left.join(right, ["o", "b1", "b2"]).where(F.col("e1") < F.col("e2"))
    return _similarity_from_sums(_pair_sums(pairs))


def target_similarity(eor: DataFrame, targets: list, few_others: bool = False) -> DataFrame:
    """(e1 = target, e2, n_common, ..., measures) for targets against every entity.

    With ``few_others``, the targets' ratings are few and sent to every task.
    """
    t = eor.where(F.col("e").isin(targets)).select(F.col("e").alias("e1"), "o", F.col("r").alias("x"))
    other = eor.select(F.col("e").alias("e2"), "o", F.col("r").alias("y"))
    if few_others:
        t = F.broadcast(t)
    pairs = t.join(other, "o").where(F.col("e1") != F.col("e2"))
    return _similarity_from_sums(_pair_sums(pairs))


def similarity_table(ratings: DataFrame, axis: str) -> DataFrame:
    """All co-rated pairs on an axis, named as the similarity jobs return them."""
    if axis == "user":
        return user_pair_similarity(ratings)
    sims = all_pair_similarity(oriented(ratings, axis))
    return sims.select(F.col("e1").alias("tag_a"), F.col("e2").alias("tag_b"),
                       "n_common", "cosine", "pearson", "msd")


# ---------------------------------------------------------------- baselines

def baseline_biases(ratings: DataFrame, reg_item: float = REG_ITEM, reg_user: float = REG_USER,
                    rounds: int = BASELINE_ROUNDS, mu: float | None = None) -> tuple[DataFrame, DataFrame, float]:
    """Regularised offsets by alternating updates: (user biases, tag biases, mu).

    Ratings are hash-partitioned by user once; each round aggregates the tag
    offsets (one row per tag, broadcast back) and recomputes the user
    offsets with a window over the existing user partitioning, so rounds add
    no shuffle of the ratings.  Each round is kept until the next one is made, and
    the lineage is cut by a checkpoint every few rounds.
    """
    if mu is None:
        mu = global_stats(ratings)[0]
    state = (ratings.select("user", "tag_id", "rating").repartition("user")
             .withColumn("bu", F.lit(0.0))).persist()
    by_user = Window.partitionBy("user")
    item_bias = previous = None
    for k in range(rounds):
        item_bias = checkpoint(state.groupBy("tag_id")
                               .agg((F.sum(F.col("rating") - mu - F.col("bu"))
                                     / (F.lit(reg_item) + F.count(F.lit(1)))).alias("bi")))
        if previous is not None:
            previous.unpersist()
        previous = state
        state = (state.drop("bu").join(F.broadcast(item_bias), "tag_id")
                 .withColumn("bu", F.sum(F.col("rating") - mu - F.col("bi")).over(by_user)
                             / (F.lit(reg_user) + F.count(F.lit(1)).over(by_user)))
                 .drop("bi"))
        state = checkpoint(state) if k % 4 == 3 else state.persist()
    kept, state = state, checkpoint(state)
    for done in (previous, kept):
        if done is not None:
            done.unpersist()
    return state.select("user", "bu").distinct(), item_bias, mu


def bias_table(user_bias: DataFrame, item_bias: DataFrame, mu: float) -> DataFrame:
    return (user_bias.select(F.lit("user").alias("axis"), F.col("user").alias("id"),
                             F.col("bu").alias("bias"))
            .unionByName(item_bias.select(F.lit("item").alias("axis"),
                                          F.col("tag_id").cast("string").alias("id"),
                                          F.col("bi").alias("bias")))
            .unionByName(user_bias.sparkSession.createDataFrame(
                [("all", "", float(mu))], "axis string, id string, bias double")))


def oriented_biases(user_bias: DataFrame, item_bias: DataFrame, axis: str):
    """(entity biases, other biases) as (e, b_e) and (o, b_o) for an axis."""
    ub = user_bias.select(F.col("user").alias("id"), F.col("bu").alias("b"))
    ib = item_bias.select(F.col("tag_id").alias("id"), F.col("bi").alias("b"))
    ent, oth = (ub, ib) if axis == "user" else (ib, ub)
    return (ent.select(F.col("id").alias("e"), F.col("b").alias("b_e")),
            oth.select(F.col("id").alias("o"), F.col("b").alias("b_o")))


# ---------------------------------------------------------------- candidates

def candidates(eor: DataFrame, targets: list) -> DataFrame:
    """(e, o): every other in the ratings that target ``e`` has not rated.

    The bounded list of targets that rated an other is gathered with it, so
    no join is planned.
    """
    rated = eor.groupBy("o").agg(F.collect_set(F.when(F.col("e").isin(targets), F.col("e"))).alias("rated"))
    missing = F.filter(F.array(*[F.lit(x) for x in targets]), lambda e: ~F.array_contains("rated", e))
    return rated.select(F.explode(missing).alias("e"), "o")


# ---------------------------------------------------------------- estimates

def knn_estimates(eor: DataFrame, targets: list, measure: str = "cosine", model: str = "basic",
                  k: int = NEIGHBOURS, mu: float | None = None, sigma: float | None = None,
                  biases: tuple | None = None, few_others: bool = False) -> DataFrame:
    """(e, o, est, fallback) for every candidate pair of the target entities.

    Either the entities or the others are tags, of which there are few; ``few_others``
    says which.  What has a row per tag is sent to the ratings, which stay where they lie
    by user: they are moved only if they do not.
    """
    if measure not in MEASURES or model not in MODELS:
        raise ValueError(f"unknown measure {measure!r} or model {model!r}")
    if mu is None or sigma is None:
        row = eor.agg(F.avg("r"), F.stddev_pop("r")).collect()[0]
        mu, sigma = float(row[0]), float(row[1] or 0.0)
    cand = candidates(eor, targets)
    # Only positive similarities can be kept, and they rank above all others,
    # so dropping the rest first leaves the 40 best kept neighbours unchanged.
    sim = (target_similarity(eor, targets, few_others).select(F.col("e1").alias("e"), "e2", F.col(measure).alias("sim"))
           .where(F.col("sim") > 0))
    rated = eor.select(F.col("e").alias("e2"), "o", "r")
    if few_others:
        neigh = rated.join(sim, "e2").join(F.broadcast(cand), ["e", "o"])
    else:  # candidates without neighbours stay, with no similarity
        neigh = cand.join(rated, "o").join(F.broadcast(sim), ["e", "e2"], "left")
    neigh = top_n_per_group(neigh, ["e", "o"], [rank_key(F.col("sim")).desc(), F.col("e2").asc()],
                            k, rank_col="_nr")

    stats = entity_stats(eor)
    if model in ("means", "zscore"):
        st2 = stats.select(F.col("e").alias("e2"), F.col("mean").alias("mu2"),
                           F.when(F.col("std") == 0, F.lit(sigma)).otherwise(F.col("std")).alias("sd2"))
        neigh = F.broadcast(neigh).join(st2, "e2") if few_others else neigh.join(F.broadcast(st2), "e2")
        x = (F.col("r") - F.col("mu2")) if model == "means" else (F.col("r") - F.col("mu2")) / F.col("sd2")
    elif model == "baseline":
        b_ent, b_oth = biases
        neigh = (neigh.join(b_ent.withColumnRenamed("e", "e2").withColumnRenamed("b_e", "b2"), "e2", "left")
                 .join(b_oth, "o", "left"))
        x = F.col("r") - (F.lit(mu) + F.coalesce(F.col("b2"), F.lit(0.0))
                          + F.coalesce(F.col("b_o"), F.lit(0.0)))
    else:
        x = F.col("r")
    out = neigh.groupBy("e", "o").agg((F.sum(F.col("sim") * x) / F.sum("sim")).alias("w"))
    if few_others:
        out = cand.join(out, ["e", "o"], "left")

    own = F.broadcast(stats.where(F.col("e").isin(targets)))
    if model == "basic":
        base = F.lit(mu)
        est = F.coalesce(F.col("w"), base)
    elif model == "means":
        out = out.join(own.select("e", F.col("mean").alias("mu_e")), "e", "left")
        base = F.coalesce(F.col("mu_e"), F.lit(mu))
        est = base + F.coalesce(F.col("w"), F.lit(0.0))
    elif model == "zscore":
        out = out.join(own.select("e", F.col("mean").alias("mu_e"),
                                    F.when(F.col("std") == 0, F.lit(sigma)).otherwise(F.col("std"))
                                    .alias("sd_e")), "e", "left")
        base = F.coalesce(F.col("mu_e"), F.lit(mu))
        est = F.when(F.col("w").isNull(), base).otherwise(base + F.col("sd_e") * F.col("w"))
    else:
        b_ent, b_oth = biases
        out = out.join(b_ent, "e", "left").join(b_oth, "o", "left")
        base = (F.lit(mu) + F.coalesce(F.col("b_e"), F.lit(0.0)) + F.coalesce(F.col("b_o"), F.lit(0.0)))
        est = base + F.coalesce(F.col("w"), F.lit(0.0))
    return out.select("e", "o", clip(est, *SCALE).alias("est"), F.col("w").isNull().alias("fallback"))


# ---------------------------------------------------------------- whole models

def knn_model(ratings: DataFrame, axis: str, measure: str, model: str, targets: list,
              k: int = NEIGHBOURS) -> DataFrame:
    """Estimates for the targets' candidates, named for the axis.

    User axis: (user, tag_id, est, fallback); item axis: (tag_id, user, est, fallback).
    """
    eor = oriented(ratings if ratings.is_cached else ratings.cache(), axis)
    mu, sigma = global_stats(ratings)
    biases = None
    if model == "baseline":
        ub, ib, _ = baseline_biases(ratings, mu=mu)
        biases = oriented_biases(ub, ib, axis)
    est = knn_estimates(eor, targets, measure, model, k, mu, sigma, biases, axis == "user")
    if axis == "user":
        return est.select(F.col("e").alias("user"), F.col("o").alias("tag_id"), "est", "fallback")
    return est.select(F.col("e").alias("tag_id"), F.col("o").alias("user"), "est", "fallback")


def top_n(estimates: DataFrame, axis: str, n: int = TOP_N) -> DataFrame:
    """Rank each target's candidates: est rounded to 9 places desc, then lower id."""
    key, other = ("user", "tag_id") if axis == "user" else ("tag_id", "user")
    ranked = top_n_per_group(estimates, [key], [rank_key(F.col("est")).desc(), F.col(other).asc()], n)
    return ranked.select(key, "rank", other, "est")


def unrated_pairs(ratings: DataFrame, targets: list) -> DataFrame:
    mu = global_stats(ratings)[0]
    cand = candidates(oriented(ratings, "user"), targets)
    return cand.select(F.col("e").alias("user"), F.col("o").alias("tag_id"),
                       F.lit(mu).alias("placeholder"))


# ---------------------------------------------------------------- jobs on a tables folder

def load_model_ratings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(ratings, top tags) for the recommenders, the ratings cached for reuse."""
    t = tagplans.load_rating_inputs(spark, tables_dir)
    top = tagplans.materialized_top(
        tagplans.tag_score(t["tag"], t["tag_mentor"], t["tag_mentee"], t["tag_question"]))
    partial = tagplans.partial_user_item_rating(**t, top=top)
    return model_ratings(partial).cache(), top


def knn_job(spark: SparkSession, tables_dir: str, axis: str, measure: str, model: str,
            ranked: bool) -> DataFrame:
    ratings, top = load_model_ratings(spark, tables_dir)
    targets = target_users(ratings) if axis == "user" else target_tags(ratings, top)
    est = knn_model(ratings, axis, measure, model, targets)
    return top_n(est, axis) if ranked else est


def run_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_stats(load_model_ratings(spark, tables_dir)[0])


def run_user_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity_table(load_model_ratings(spark, tables_dir)[0], "user")


def run_item_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity_table(load_model_ratings(spark, tables_dir)[0], "item")


def run_baseline_biases(spark: SparkSession, tables_dir: str) -> DataFrame:
    ub, ib, mu = baseline_biases(load_model_ratings(spark, tables_dir)[0])
    return bias_table(ub, ib, mu)


def run_unrated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings, _ = load_model_ratings(spark, tables_dir)
    return unrated_pairs(ratings, target_users(ratings))


def run_knn_basic_user_cosine_top10(spark, tables_dir):
    return knn_job(spark, tables_dir, "user", "cosine", "basic", True)


def run_knn_basic_user_msd_top10(spark, tables_dir):
    return knn_job(spark, tables_dir, "user", "msd", "basic", True)


def run_knn_means_user_pearson_top10(spark, tables_dir):
    return knn_job(spark, tables_dir, "user", "pearson", "means", True)


def run_knn_basic_item_cosine_top10(spark, tables_dir):
    return knn_job(spark, tables_dir, "item", "cosine", "basic", True)


def run_knn_means_item_pearson_top10(spark, tables_dir):
    return knn_job(spark, tables_dir, "item", "pearson", "means", True)


def run_knn_zscore_user_cosine(spark, tables_dir):
    return knn_job(spark, tables_dir, "user", "cosine", "zscore", False)


def run_knn_zscore_item_cosine(spark, tables_dir):
    return knn_job(spark, tables_dir, "item", "cosine", "zscore", False)


def run_knn_baseline_user_cosine(spark, tables_dir):
    return knn_job(spark, tables_dir, "user", "cosine", "baseline", False)
