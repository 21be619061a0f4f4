"""Expected-result SQL (DuckDB dialect) for the label and mentor feature jobs."""

# Cleaned label ids: outer white space trimmed, empty lines dropped, distinct.
CLEAN_LABELS_CTE = """
labels AS (
  SELECT DISTINCT trim(id, E' \\t\\r\\n\\f\\x0b') AS id FROM pro_list
  WHERE trim(id, E' \\t\\r\\n\\f\\x0b') <> '')
"""

SCAN_ID_LIST_SQL = f"""
WITH {CLEAN_LABELS_CTE}
SELECT id FROM labels
"""

FLAG_PRO_MENTORS_SQL = f"""
WITH {CLEAN_LABELS_CTE}
SELECT m.id, m.district, m.field, m.introduction, m.joined_date,
       CAST(CASE WHEN m.id IN (SELECT id FROM labels) THEN 1 ELSE 0 END AS TINYINT) AS pro_mentor
FROM mentor m
"""

FEATURES_CTE = f"""
{CLEAN_LABELS_CTE},
answers AS (
  SELECT mentor_id AS id, count(*) AS num_of_answers,
         CAST(avg(score) AS DECIMAL(14,4)) AS avg_of_answer_score,
         CAST(avg(body) AS DECIMAL(14,4)) AS avg_of_answer_body
  FROM (SELECT DISTINCT id, mentor_id, score, body FROM answer) GROUP BY mentor_id),
members AS (
  SELECT group_id, count(*) AS members
  FROM (SELECT DISTINCT group_id, mentee_id FROM group_membership) GROUP BY group_id),
groups AS (
  SELECT g.mentor AS id, count(*) AS num_of_groups,
         CAST(avg(coalesce(m.members, 0)) AS DECIMAL(14,4)) AS avg_of_group_members
  FROM mentoring_group g LEFT JOIN members m ON m.group_id = g.id GROUP BY g.mentor),
emails AS (
  SELECT recipient_id AS id, count(DISTINCT id) AS num_of_emails FROM email GROUP BY recipient_id),
tags AS (
  SELECT mentor_id AS id, count(DISTINCT tag_id) AS num_of_tags FROM tag_mentor GROUP BY mentor_id),
features AS (
  SELECT m.id,
         CAST(CASE WHEN m.id IN (SELECT id FROM labels) THEN 1 ELSE 0 END AS TINYINT) AS pro_mentor,
         CAST(trunc((epoch_us(TIMESTAMP '2020-01-01 00:00:00') - epoch_us(m.joined_date))
                   / 3600000000.0) AS BIGINT) AS age,
         m.introduction, m.field,
         CAST(coalesce(a.num_of_answers, 0) AS BIGINT) AS num_of_answers,
         a.avg_of_answer_score, a.avg_of_answer_body,
         CAST(coalesce(g.num_of_groups, 0) AS BIGINT) AS num_of_groups,
         g.avg_of_group_members,
         CAST(coalesce(e.num_of_emails, 0) AS BIGINT) AS num_of_emails,
         CAST(coalesce(t.num_of_tags, 0) AS BIGINT) AS num_of_tags
  FROM mentor m
  LEFT JOIN answers a ON a.id = m.id LEFT JOIN groups g ON g.id = m.id
  LEFT JOIN emails e ON e.id = m.id LEFT JOIN tags t ON t.id = m.id),
mentor_features AS (
  SELECT id, pro_mentor, age,
         CAST(CASE WHEN introduction IS NULL THEN 0 ELSE greatest(1, num_of_groups) END AS BIGINT)
           AS have_introduction,
         CAST(CASE WHEN field IS NULL THEN 0 ELSE greatest(1, num_of_groups) END AS BIGINT)
           AS have_field,
         num_of_answers, avg_of_answer_score, avg_of_answer_body, num_of_groups,
         avg_of_group_members, num_of_emails, num_of_tags
  FROM features)
"""

MENTOR_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT * FROM mentor_features
"""

MENTOR_FEATURES_BINARY_SQL = f"""
WITH {FEATURES_CTE}
SELECT id, pro_mentor, age,
       CAST(CASE WHEN introduction IS NULL THEN 0 ELSE 1 END AS BIGINT) AS have_introduction,
       CAST(CASE WHEN field IS NULL THEN 0 ELSE 1 END AS BIGINT) AS have_field,
       num_of_answers, avg_of_answer_score, avg_of_answer_body, num_of_groups,
       avg_of_group_members, num_of_emails, num_of_tags
FROM features
"""

MENTOR_FEATURE_VECTORS_SQL = f"""
WITH {FEATURES_CTE}
SELECT id, CAST(pro_mentor AS DOUBLE) AS label,
       [CAST(age AS DOUBLE), CAST(have_introduction AS DOUBLE), CAST(have_field AS DOUBLE),
        CAST(num_of_answers AS DOUBLE), coalesce(CAST(avg_of_answer_score AS DOUBLE), 0),
        coalesce(CAST(avg_of_answer_body AS DOUBLE), 0), CAST(num_of_groups AS DOUBLE),
        coalesce(CAST(avg_of_group_members AS DOUBLE), 0), CAST(num_of_emails AS DOUBLE),
        CAST(num_of_tags AS DOUBLE)] AS features
FROM mentor_features
"""

EXPORT_MENTOR_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT id, CAST(pro_mentor AS VARCHAR) AS pro_mentor, CAST(age AS VARCHAR) AS age,
       CAST(have_introduction AS VARCHAR) AS have_introduction,
       CAST(have_field AS VARCHAR) AS have_field,
       CAST(num_of_answers AS VARCHAR) AS num_of_answers,
       coalesce(CAST(avg_of_answer_score AS VARCHAR), '') AS avg_of_answer_score,
       coalesce(CAST(avg_of_answer_body AS VARCHAR), '') AS avg_of_answer_body,
       CAST(num_of_groups AS VARCHAR) AS num_of_groups,
       coalesce(CAST(avg_of_group_members AS VARCHAR), '') AS avg_of_group_members,
       CAST(num_of_emails AS VARCHAR) AS num_of_emails,
       CAST(num_of_tags AS VARCHAR) AS num_of_tags
FROM mentor_features
"""

SCAN_FEATURES_INFERRED_SQL = f"""
WITH {FEATURES_CTE}
SELECT id, CAST(pro_mentor AS BIGINT) AS pro_mentor, age, have_introduction, have_field,
       num_of_answers, CAST(avg_of_answer_score AS DOUBLE) AS avg_of_answer_score,
       CAST(avg_of_answer_body AS DOUBLE) AS avg_of_answer_body, num_of_groups,
       CAST(avg_of_group_members AS DOUBLE) AS avg_of_group_members, num_of_emails, num_of_tags
FROM mentor_features
"""

NODE_IMPURITY_SQL = f"""
WITH {CLEAN_LABELS_CTE},
counts AS (
  SELECT field, count(*) AS rows,
         count(*) FILTER (WHERE id IN (SELECT id FROM labels)) AS pro_rows
  FROM mentor GROUP BY field)
SELECT field, CAST(rows AS BIGINT) AS rows, CAST(pro_rows AS BIGINT) AS pro_rows,
       1 - (pro_rows / rows) ** 2 - (1 - pro_rows / rows) ** 2 AS gini,
       - (CASE WHEN pro_rows > 0 THEN (pro_rows / rows) * log2(pro_rows / rows) ELSE 0 END)
       - (CASE WHEN pro_rows < rows THEN (1 - pro_rows / rows) * log2(1 - pro_rows / rows) ELSE 0 END)
         AS entropy
FROM counts
"""
