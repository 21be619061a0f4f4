"""Expected-result SQL (DuckDB dialect) for merged tags and suggestions by rules."""

from tagwise.plans.association_sql import ASSOCIATION_RULES_SQL
from tagwise.plans.tags_sql import USER_ITEM_RATING_SQL

MERGE_TAGS_SQL = r"""
WITH named AS (SELECT id, name, nullif(lower(regexp_replace(name, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')), '') AS topic
               FROM tag),
owner AS (SELECT id, name, CASE WHEN topic IS NULL THEN id ELSE min(id) OVER (PARTITION BY topic) END AS survivor FROM named)
SELECT o.survivor AS tag_id, min(o.name) FILTER (o.id = o.survivor) AS tag_name,
       coalesce(list(DISTINCT o.id ORDER BY o.id) FILTER (o.id <> o.survivor), []) AS merged_ids,
       (SELECT count(DISTINCT mentor_id) FROM tag_mentor l JOIN owner p ON p.id = l.tag_id WHERE p.survivor = o.survivor) AS num_mentor,
       (SELECT count(DISTINCT mentee_id) FROM tag_mentee l JOIN owner p ON p.id = l.tag_id WHERE p.survivor = o.survivor) AS num_mentee,
       (SELECT count(DISTINCT question_id) FROM tag_question l JOIN owner p ON p.id = l.tag_id WHERE p.survivor = o.survivor)
           AS num_question
FROM owner o GROUP BY o.survivor
"""

SUGGEST_TAGS_BY_RULES_SQL = f"""
WITH rule AS ({ASSOCIATION_RULES_SQL}),
rating AS ({USER_ITEM_RATING_SQL}),
owned AS (SELECT "user", list(tag_id) AS items FROM rating GROUP BY "user"),
implied AS (SELECT "user", consequents[1] AS tag_id, max(confidence) AS confidence, arg_max(lift, confidence) AS lift
            FROM owned, rule WHERE len(consequents) = 1 AND list_has_all(items, antecedents)
              AND NOT list_contains(items, consequents[1]) GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY "user" ORDER BY confidence DESC, tag_id) AS INTEGER) AS rank FROM implied)
SELECT "user", rank, tag_id, confidence, lift FROM ranked WHERE rank <= 10
"""
