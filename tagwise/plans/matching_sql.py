"""Expected-result SQL (DuckDB dialect) for suggested group members and routed questions."""

_HOMES = r"""SELECT DISTINCT id, lower(regexp_replace(district, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')) AS home FROM"""

SUGGEST_GROUP_MEMBERS_SQL = f"""
WITH leader AS ({_HOMES} mentor), guest AS ({_HOMES} mentee),
pair AS (SELECT g.id AS group_id, guest.id AS mentee_id, count(DISTINCT f.tag_id) AS shared_tags
         FROM mentoring_group g JOIN leader ON leader.id = g.mentor JOIN guest ON guest.home = leader.home AND guest.home <> ''
         JOIN tag_mentor l ON l.mentor_id = leader.id JOIN tag_mentee f ON f.mentee_id = guest.id AND f.tag_id = l.tag_id
         WHERE NOT EXISTS (FROM group_membership m WHERE m.group_id = g.id AND m.mentee_id = guest.id)
         GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY group_id ORDER BY shared_tags DESC, mentee_id) AS INTEGER) AS rank FROM pair)
SELECT group_id, rank, mentee_id, shared_tags FROM ranked WHERE rank <= 10
"""

ROUTE_QUESTIONS_SQL = """
WITH waiting AS (SELECT DISTINCT id FROM question q WHERE NOT EXISTS (FROM answer a WHERE a.question_id = q.id)),
link AS (SELECT DISTINCT question_id, tag_id FROM tag_question),
given AS (SELECT DISTINCT a.mentor_id, a.id, link.tag_id FROM answer a JOIN link ON link.question_id = a.question_id
          WHERE a.id IS NOT NULL AND a.mentor_id IN (SELECT id FROM mentor WHERE id IS NOT NULL)),
pair AS (SELECT w.id AS question_id, g.mentor_id, count(*) AS record
         FROM waiting w JOIN link ON link.question_id = w.id JOIN given g ON g.tag_id = link.tag_id GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY question_id ORDER BY record DESC, mentor_id) AS INTEGER) AS rank FROM pair)
SELECT question_id, rank, mentor_id, record FROM ranked WHERE rank <= 10
"""
