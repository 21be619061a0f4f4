"""Expected-result SQL (DuckDB dialect) for baskets, frequent itemsets and rules.

Itemsets are enumerated by a recursive query that extends each frequent set
by a larger tag and recounts its baskets, an Apriori search independent of
FP-growth.
"""

from tagwise.plans.tags_sql import RATINGS_CTE

BASKETS_CTE = f"""
{RATINGS_CTE},
baskets AS (
  SELECT "user", list_sort(list(DISTINCT tag_id)) AS items
  FROM partial_user_item_rating GROUP BY "user"),
basket_count AS (SELECT count(*) AS n FROM baskets),
itemsets AS (
  WITH RECURSIVE grow(items, last_item) AS (
    SELECT [tag_id], tag_id FROM (SELECT DISTINCT tag_id FROM partial_user_item_rating)
    UNION ALL
    SELECT list_append(g.items, c.tag_id), c.tag_id
    FROM grow g JOIN (SELECT DISTINCT tag_id FROM partial_user_item_rating) c
      ON c.tag_id > g.last_item
    WHERE (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, g.items)) * 100
          >= (SELECT n FROM basket_count))
  SELECT items, count AS count, count / (SELECT n FROM basket_count) AS support FROM (
    SELECT g.items, CAST((SELECT count(*) FROM baskets b WHERE list_has_all(b.items, g.items))
                         AS BIGINT) AS count
    FROM grow g)
  WHERE count * 100 >= (SELECT n FROM basket_count)),
splits AS (
  SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequents,
         count AS n_ac
  FROM (SELECT items, count, unnest(range(1, (1 << len(items)) - 1)) AS mask
        FROM itemsets WHERE len(items) >= 2)),
rules AS (
  SELECT s.antecedents, s.consequents,
         a.count / n AS antecedent_support, c.count / n AS consequent_support,
         s.n_ac / n AS support, s.n_ac / a.count AS confidence,
         CAST(s.n_ac * n AS DOUBLE) / CAST(a.count * c.count AS DOUBLE) AS lift,
         s.n_ac / n - (a.count / n) * (c.count / n) AS leverage,
         CASE WHEN s.n_ac = a.count THEN 'Infinity'::DOUBLE
              ELSE (1 - c.count / n) / (1 - s.n_ac / a.count) END AS conviction
  FROM splits s JOIN itemsets a ON a.items = s.antecedents
  JOIN itemsets c ON c.items = s.consequents, basket_count
  WHERE s.n_ac * n >= a.count * c.count)
"""

BASKETS_SQL = f"""
WITH {BASKETS_CTE}
SELECT "user", items FROM baskets
"""

FREQUENT_ITEMSETS_SQL = f"""
WITH {BASKETS_CTE}
SELECT items, count, support FROM itemsets
"""

ASSOCIATION_RULES_SQL = f"""
WITH {BASKETS_CTE}
SELECT * FROM rules
"""

TOP_RULES_SQL = f"""
WITH {BASKETS_CTE}
SELECT CAST(row_number() OVER (ORDER BY lift DESC, antecedents, consequents) AS INTEGER) AS rank,
       * FROM rules
QUALIFY rank <= 10
"""
