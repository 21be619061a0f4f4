"""Expected-result SQL (DuckDB dialect) for rating statistics, similarities, baselines
and the neighbourhood recommenders.

The neighbour queries follow the model definition literally: every rater of
the candidate is ranked (no-overlap similarity counted as 0), the 40 best
are taken and only then are non-positive similarities dropped.
"""

from tagwise.plans.tags_sql import RATINGS_CTE

MODEL_RATINGS_CTE = f"""
{RATINGS_CTE},
r AS (SELECT "user", tag_id, CAST(rating AS DOUBLE) AS rating FROM partial_user_item_rating),
g AS (SELECT avg(rating) AS mu, stddev_pop(rating) AS sigma FROM r)
"""

RATING_STATS_SQL = f"""
WITH {MODEL_RATINGS_CTE}
SELECT 'user' AS axis, "user" AS id, count(*) AS n, avg(rating) AS mean,
       stddev_pop(rating) AS std FROM r GROUP BY "user"
UNION ALL
SELECT 'item', CAST(tag_id AS VARCHAR), count(*), avg(rating), stddev_pop(rating)
FROM r GROUP BY tag_id
UNION ALL
SELECT 'all', '', count(*), avg(rating), stddev_pop(rating) FROM r
"""

SIMILARITY_MEASURES = """
  CASE WHEN sxx * syy = 0 THEN 0 ELSE sxy / sqrt(sxx * syy) END AS cosine,
  CASE WHEN n * sxx - sx * sx <= 0 OR n * syy - sy * sy <= 0 THEN 0
       ELSE (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) END AS pearson,
  1 / (1 + sdd / n) AS msd
"""

PAIR_SUMS = """
  count(*) AS n, sum(a.r) AS sx, sum(b.r) AS sy, sum(a.r * a.r) AS sxx, sum(b.r * b.r) AS syy,
  sum(a.r * b.r) AS sxy, sum((a.r - b.r) * (a.r - b.r)) AS sdd
"""

USER_SIMILARITY_SQL = f"""
WITH {MODEL_RATINGS_CTE},
eor AS (SELECT "user" AS e, tag_id AS o, rating AS r FROM r),
sums AS (SELECT a.e AS e1, b.e AS e2, {PAIR_SUMS}
         FROM eor a JOIN eor b ON a.o = b.o AND a.e < b.e GROUP BY a.e, b.e)
SELECT e1 AS user_a, e2 AS user_b, CAST(n AS BIGINT) AS n_common, {SIMILARITY_MEASURES} FROM sums
"""

ITEM_SIMILARITY_SQL = f"""
WITH {MODEL_RATINGS_CTE},
eor AS (SELECT tag_id AS e, "user" AS o, rating AS r FROM r),
sums AS (SELECT a.e AS e1, b.e AS e2, {PAIR_SUMS}
         FROM eor a JOIN eor b ON a.o = b.o AND a.e < b.e GROUP BY a.e, b.e)
SELECT e1 AS tag_a, e2 AS tag_b, CAST(n AS BIGINT) AS n_common, {SIMILARITY_MEASURES} FROM sums
"""


def _unrolled_biases(rounds: int = 10) -> str:
    parts = ['bu0 AS (SELECT DISTINCT "user", CAST(0 AS DOUBLE) AS bu FROM r)']
    for k in range(1, rounds + 1):
        parts.append(
            f"bi{k} AS (SELECT r.tag_id, sum(r.rating - g.mu - u.bu) / (10 + count(*)) AS bi "
            f"FROM r JOIN bu{k - 1} u ON u.\"user\" = r.\"user\", g GROUP BY r.tag_id)")
        parts.append(
            f"bu{k} AS (SELECT r.\"user\", sum(r.rating - g.mu - i.bi) / (15 + count(*)) AS bu "
            f"FROM r JOIN bi{k} i ON i.tag_id = r.tag_id, g GROUP BY r.\"user\")")
    parts.append(f"user_bias AS (SELECT * FROM bu{rounds})")
    parts.append(f"item_bias AS (SELECT * FROM bi{rounds})")
    return ",\n".join(parts)


# Ten rounds of alternating offset updates, unrolled into one CTE chain.
BIASES_CTE = f"""
{MODEL_RATINGS_CTE},
{_unrolled_biases()}
"""

BASELINE_BIASES_SQL = f"""
WITH {BIASES_CTE}
SELECT 'user' AS axis, "user" AS id, bu AS bias FROM user_bias
UNION ALL SELECT 'item', CAST(tag_id AS VARCHAR), bi FROM item_bias
UNION ALL SELECT 'all', '', mu FROM g
"""

RATING_ERRORS_SQL = f"""
WITH {BIASES_CTE},
est AS (
  SELECT r.rating, greatest(1, least(10, g.mu + u.bu + i.bi)) AS est
  FROM r JOIN user_bias u ON u."user" = r."user" JOIN item_bias i ON i.tag_id = r.tag_id, g)
SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg((rating - est) * (rating - est))) AS rmse,
       avg(abs(rating - est)) AS mae FROM est
"""

TARGET_USERS_CTE = """
target_users AS (SELECT DISTINCT "user" AS e FROM r ORDER BY e DESC LIMIT 5)
"""

UNRATED_PAIRS_SQL = f"""
WITH {MODEL_RATINGS_CTE}, {TARGET_USERS_CTE}
SELECT t.e AS "user", i.tag_id, g.mu AS placeholder
FROM target_users t, (SELECT DISTINCT tag_id FROM r) i, g
WHERE NOT EXISTS (SELECT 1 FROM r x WHERE x."user" = t.e AND x.tag_id = i.tag_id)
"""


def _knn_sql(axis: str, measure: str, model: str, ranked: bool) -> str:
    if axis == "user":
        eor = 'SELECT "user" AS e, tag_id AS o, rating AS r FROM r'
        targets = TARGET_USERS_CTE
        names = 'c.e AS "user", c.o AS tag_id'
        ent_bias = 'SELECT "user" AS e, bu AS b FROM user_bias'
        oth_bias = 'SELECT tag_id AS o, bi AS b FROM item_bias'
    else:
        eor = 'SELECT tag_id AS e, "user" AS o, rating AS r FROM r'
        targets = ("target_tags AS (SELECT tag_id AS e FROM top_tags "
                   "WHERE tag_id IN (SELECT tag_id FROM r) ORDER BY rank LIMIT 5)")
        names = 'c.e AS tag_id, c.o AS "user"'
        ent_bias = 'SELECT tag_id AS e, bi AS b FROM item_bias'
        oth_bias = 'SELECT "user" AS o, bu AS b FROM user_bias'
    target_name = "target_users" if axis == "user" else "target_tags"
    x = {"basic": "n.r", "means": "(n.r - s2.mean)", "zscore": "(n.r - s2.mean) / s2.sd",
         "baseline": "(n.r - (g.mu + coalesce(be2.b, 0) + coalesce(bo.b, 0)))"}[model]
    est = {"basic": "coalesce(w.w, g.mu)",
           "means": "s.mean + coalesce(w.w, 0)",
           "zscore": "CASE WHEN w.w IS NULL THEN s.mean ELSE s.mean + s.sd * w.w END",
           "baseline": "g.mu + coalesce(be.b, 0) + coalesce(bo.b, 0) + coalesce(w.w, 0)"}[model]
    head = BIASES_CTE if model == "baseline" else MODEL_RATINGS_CTE
    bias_ctes = (f", ent_bias AS ({ent_bias}), oth_bias AS ({oth_bias})"
                 if model == "baseline" else "")
    body = f"""
WITH {head}, eor AS ({eor}), {targets}{bias_ctes},
cand AS (
  SELECT t.e, o.o FROM {target_name} t, (SELECT DISTINCT o FROM eor) o
  WHERE NOT EXISTS (SELECT 1 FROM eor x WHERE x.e = t.e AND x.o = o.o)),
sums AS (
  SELECT a.e AS e1, b.e AS e2, {PAIR_SUMS}
  FROM eor a JOIN eor b ON a.o = b.o AND a.e <> b.e
  WHERE a.e IN (SELECT e FROM {target_name}) GROUP BY a.e, b.e),
sims AS (SELECT e1, e2, {measure} AS sim FROM (SELECT e1, e2, {SIMILARITY_MEASURES} FROM sums)),
stats AS (
  SELECT e, avg(r) AS mean,
         CASE WHEN stddev_pop(r) = 0 THEN (SELECT sigma FROM g) ELSE stddev_pop(r) END AS sd
  FROM eor GROUP BY e),
ranked AS (
  SELECT c.e, c.o, n.e AS e2, n.r, coalesce(s.sim, 0) AS sim
  FROM cand c JOIN eor n ON n.o = c.o LEFT JOIN sims s ON s.e1 = c.e AND s.e2 = n.e
  QUALIFY row_number() OVER (PARTITION BY c.e, c.o ORDER BY round(coalesce(s.sim, 0), 9) DESC, n.e)
          <= 40),
kept AS (SELECT * FROM ranked WHERE sim > 0),
w AS (
  SELECT n.e, n.o, sum(n.sim * {x}) / sum(n.sim) AS w
  FROM kept n JOIN stats s2 ON s2.e = n.e2
  {"LEFT JOIN ent_bias be2 ON be2.e = n.e2 LEFT JOIN oth_bias bo ON bo.o = n.o" if model == "baseline" else ""}
  , g GROUP BY n.e, n.o),
est AS (
  SELECT {names}, greatest(1, least(10, {est})) AS est, w.w IS NULL AS fallback
  FROM cand c LEFT JOIN w ON w.e = c.e AND w.o = c.o LEFT JOIN stats s ON s.e = c.e
  {"LEFT JOIN ent_bias be ON be.e = c.e LEFT JOIN oth_bias bo ON bo.o = c.o" if model == "baseline" else ""}
  , g)
"""
    if not ranked:
        cols = '"user", tag_id' if axis == "user" else 'tag_id, "user"'
        return body + f"SELECT {cols}, est, fallback FROM est"
    key, other = ('"user"', "tag_id") if axis == "user" else ("tag_id", '"user"')
    return body + f"""
SELECT {key}, CAST(row_number() OVER (PARTITION BY {key} ORDER BY round(est, 9) DESC, {other})
                   AS INTEGER) AS rank, {other}, est
FROM est QUALIFY rank <= 10
"""


KNN_BASIC_USER_COSINE_TOP10_SQL = _knn_sql("user", "cosine", "basic", True)
KNN_BASIC_USER_MSD_TOP10_SQL = _knn_sql("user", "msd", "basic", True)
KNN_MEANS_USER_PEARSON_TOP10_SQL = _knn_sql("user", "pearson", "means", True)
KNN_BASIC_ITEM_COSINE_TOP10_SQL = _knn_sql("item", "cosine", "basic", True)
KNN_MEANS_ITEM_PEARSON_TOP10_SQL = _knn_sql("item", "pearson", "means", True)
KNN_ZSCORE_USER_COSINE_SQL = _knn_sql("user", "cosine", "zscore", False)
KNN_ZSCORE_ITEM_COSINE_SQL = _knn_sql("item", "cosine", "zscore", False)
KNN_BASELINE_USER_COSINE_SQL = _knn_sql("user", "cosine", "baseline", False)
