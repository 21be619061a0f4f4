"""Expected-result SQL (DuckDB dialect) for the tag and rating jobs.

Each constant states, over the raw tables registered as views under their
own names, the rows one job must return.  Tests run them with DuckDB and
compare with the Spark plans.
"""

# Distinct tag links counted per tag, every tag row kept with zeros.
TAG_COUNTS_CTE = """
tag_links AS (
  SELECT DISTINCT tag_id, 'mentor' AS kind, mentor_id AS member FROM tag_mentor
  UNION SELECT DISTINCT tag_id, 'mentee', mentee_id FROM tag_mentee
  UNION SELECT DISTINCT tag_id, 'question', question_id FROM tag_question),
tag_link_counts AS (
  SELECT tag_id,
         count(*) FILTER (WHERE kind = 'mentor') AS num_mentor,
         count(*) FILTER (WHERE kind = 'mentee') AS num_mentee,
         count(*) FILTER (WHERE kind = 'question') AS num_question
  FROM tag_links WHERE member IS NOT NULL GROUP BY tag_id),
tag_counts AS (
  SELECT t.id AS tag_id, t.name AS tag_name,
         CAST(coalesce(c.num_mentor, 0) AS BIGINT) AS num_mentor,
         CAST(coalesce(c.num_mentee, 0) AS BIGINT) AS num_mentee,
         CAST(coalesce(c.num_question, 0) AS BIGINT) AS num_question,
         CAST(coalesce(c.num_mentor, 0) + coalesce(c.num_mentee, 0)
              + coalesce(c.num_question, 0) AS BIGINT) AS score
  FROM tag t LEFT JOIN tag_link_counts c ON c.tag_id = t.id),
top_tags AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, tag_id) AS INTEGER) AS rank, *
  FROM tag_counts QUALIFY rank <= 50)
"""

TAG_SCORE_SQL = f"""
WITH {TAG_COUNTS_CTE}
SELECT rank, tag_id, tag_name, num_mentor, num_mentee, num_question, score FROM top_tags
"""

ACTIVE_USERS_SQL = """
SELECT DISTINCT "user" FROM (
  SELECT mentor_id AS "user" FROM tag_mentor UNION ALL SELECT mentee_id FROM tag_mentee
  UNION ALL SELECT mentee_id FROM question UNION ALL SELECT mentor_id FROM answer)
WHERE "user" IS NOT NULL
"""

# Posts per (user, question): questions asked plus distinct answers given.
POSTS_CTE = """
posts AS (
  SELECT mentee_id AS "user", id AS question_id FROM question
  UNION ALL
  SELECT mentor_id, question_id FROM (SELECT DISTINCT id, mentor_id, question_id FROM answer)),
question_tags AS (SELECT DISTINCT tag_id, question_id FROM tag_question)
"""

USER_TAG_ACTIVITY_SQL = f"""
WITH {POSTS_CTE}
SELECT p."user", q.tag_id, CAST(count(*) AS BIGINT) AS activity
FROM posts p JOIN question_tags q ON q.question_id = p.question_id
WHERE p."user" IS NOT NULL
GROUP BY p."user", q.tag_id
"""

USER_TAG_FOLLOWS_SQL = """
SELECT "user", tag_id, list_sort(list(DISTINCT role)) AS roles FROM (
  SELECT mentor_id AS "user", tag_id, 'mentor' AS role FROM tag_mentor
  UNION ALL SELECT mentee_id, tag_id, 'mentee' FROM tag_mentee)
GROUP BY "user", tag_id
"""

RATINGS_CTE = f"""
{TAG_COUNTS_CTE},
{POSTS_CTE},
activity AS (
  SELECT p."user", q.tag_id, count(*) AS activity
  FROM posts p JOIN question_tags q ON q.question_id = p.question_id
  WHERE q.tag_id IN (SELECT tag_id FROM top_tags) AND p."user" IS NOT NULL
  GROUP BY ALL),
follows AS (
  SELECT DISTINCT "user", tag_id FROM (
    SELECT mentor_id AS "user", tag_id FROM tag_mentor
    UNION ALL SELECT mentee_id, tag_id FROM tag_mentee)
  WHERE tag_id IN (SELECT tag_id FROM top_tags)),
ratings AS (
  SELECT coalesce(a."user", f."user") AS "user", coalesce(a.tag_id, f.tag_id) AS tag_id,
         CAST(5 * (CASE WHEN f."user" IS NULL THEN 0 ELSE 1 END)
              + least(coalesce(a.activity, 0), 5) AS INTEGER) AS rating
  FROM activity a FULL JOIN follows f ON f."user" = a."user" AND f.tag_id = a.tag_id),
user_item_rating AS (
  SELECT r."user", r.tag_id, t.tag_name AS item, r.rating
  FROM ratings r JOIN top_tags t ON t.tag_id = r.tag_id WHERE r.rating >= 1),
partial_user_item_rating AS (
  SELECT * FROM user_item_rating
  WHERE "user" IN (SELECT "user" FROM user_item_rating GROUP BY "user" HAVING count(*) >= 4))
"""

USER_ITEM_RATING_SQL = f"""
WITH {RATINGS_CTE}
SELECT "user", tag_id, item, rating FROM user_item_rating
"""

PARTIAL_USER_ITEM_RATING_SQL = f"""
WITH {RATINGS_CTE}
SELECT "user", tag_id, item, rating FROM partial_user_item_rating
"""

TAG_COOCCURRENCE_SQL = """
WITH tq AS (SELECT DISTINCT tag_id, question_id FROM tag_question)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, CAST(count(*) AS BIGINT) AS questions
FROM tq a JOIN tq b ON a.question_id = b.question_id AND a.tag_id < b.tag_id
GROUP BY a.tag_id, b.tag_id
"""

RATING_VIEWS_SQL = f"""
WITH {RATINGS_CTE}
SELECT 'tag_score' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM top_tags
UNION ALL SELECT 'user_item_rating', count(*) FROM user_item_rating
UNION ALL SELECT 'partial_user_item_rating', count(*) FROM partial_user_item_rating
"""
