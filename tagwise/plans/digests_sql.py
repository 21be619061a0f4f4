"""Expected-result SQL (DuckDB dialect) for the digest jobs."""

PLAN_DIGESTS_SQL = """
WITH open AS (SELECT DISTINCT id, posted_date FROM question
              WHERE NOT EXISTS (SELECT 1 FROM answer a WHERE a.question_id = question.id)),
sent AS (SELECT DISTINCT recipient_id, unnest(question_ids) AS question_id FROM email),
candidate AS (SELECT DISTINCT m.id AS recipient_id, o.id, o.posted_date
              FROM mentor m JOIN tag_mentor tm ON tm.mentor_id = m.id
              JOIN tag_question tq ON tq.tag_id = tm.tag_id JOIN open o ON o.id = tq.question_id
              WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.recipient_id = m.id AND s.question_id = o.id)),
best AS (SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY posted_date DESC, id) AS k FROM candidate)
SELECT recipient_id, list(id ORDER BY k) AS question_ids FROM best WHERE k <= 10 GROUP BY recipient_id
"""

ANSWER_LATENCY_BY_FREQUENCY_SQL = r"""
WITH e AS (SELECT DISTINCT id, recipient_id, date_sent, question_ids,
                  lower(regexp_replace(frequency_level, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')) AS level
           FROM email),
listed AS (SELECT DISTINCT id, recipient_id, date_sent, level, unnest(question_ids) AS question_id FROM e),
latency AS (SELECT level, (SELECT min(epoch_us(a.answered_date)) FROM answer a
                           WHERE a.mentor_id = l.recipient_id AND a.question_id = l.question_id
                             AND a.answered_date >= l.date_sent) - epoch_us(date_sent) AS us
            FROM listed l WHERE question_id IS NOT NULL),
per AS (SELECT level, count(*) AS listings, count(us) AS answered, avg(us / 3.6e9) AS mean_hours,
               median(us / 3.6e9) AS median_hours FROM latency GROUP BY level)
SELECT level AS frequency_level, coalesce(listings, 0) AS listings, coalesce(answered, 0) AS answered,
       answered / listings AS conversion, mean_hours, median_hours
FROM (SELECT DISTINCT level FROM e) LEFT JOIN per USING (level)
"""
