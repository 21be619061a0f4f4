"""Expected-result SQL (DuckDB dialect) for the operational site reports."""

QUESTION_FIRST_ANSWER_SQL = """
WITH a AS (SELECT DISTINCT id, question_id, answered_date FROM answer)
SELECT q.id AS question_id, CAST(count(*) AS BIGINT) AS answers,
       min(a.answered_date) AS first_answered_date,
       CAST(trunc((epoch_us(min(a.answered_date)) - epoch_us(q.posted_date)) / 3600000000.0)
            AS BIGINT) AS hours_to_first
FROM question q JOIN a ON a.question_id = q.id
GROUP BY q.id, q.posted_date
"""

UNANSWERED_QUESTIONS_SQL = """
SELECT id, mentee_id, posted_date FROM question q
WHERE NOT EXISTS (SELECT 1 FROM answer a WHERE a.question_id = q.id)
"""

TOP_MENTORS_BY_ANSWERS_SQL = """
WITH a AS (SELECT DISTINCT id, mentor_id, score FROM answer),
per AS (SELECT mentor_id, count(*) AS answers, avg(score) AS avg_score FROM a
        WHERE mentor_id IN (SELECT id FROM mentor) GROUP BY mentor_id)
SELECT CAST(row_number() OVER (ORDER BY answers DESC, mentor_id) AS INTEGER) AS rank,
       mentor_id, CAST(answers AS BIGINT) AS answers, avg_score
FROM per QUALIFY rank <= 100
"""

EMAIL_ANSWER_CONVERSION_SQL = """
WITH e AS (SELECT DISTINCT id, recipient_id, date_sent, question_ids FROM email),
listed AS (SELECT DISTINCT id AS email_id, recipient_id, date_sent, unnest(question_ids) AS question_id
           FROM e)
SELECT email_id, question_id,
       EXISTS (SELECT 1 FROM answer a WHERE a.mentor_id = l.recipient_id
               AND a.question_id = l.question_id AND a.answered_date >= l.date_sent) AS answered
FROM listed l
"""

MENTOR_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT mentor_id, CAST(date_trunc('month', answered_date) AS DATE) AS month FROM answer),
s AS (SELECT mentor_id, min(month) AS cohort FROM m GROUP BY mentor_id),
every AS (SELECT cohort, count(*) AS cohort_size,
                 unnest(range(cohort, (SELECT max(month) FROM m) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS month
          FROM s GROUP BY cohort)
SELECT e.cohort, CAST(date_diff('month', e.cohort, e.month) AS INTEGER) AS months_since, cohort_size,
       count(m.mentor_id) AS active, count(m.mentor_id) / cohort_size AS retention
FROM every e LEFT JOIN (SELECT * FROM m JOIN s USING (mentor_id)) m ON m.cohort = e.cohort AND m.month = e.month
GROUP BY e.cohort, e.month, cohort_size
"""

GROUP_SIZES_SQL = """
WITH m AS (SELECT group_id, count(DISTINCT mentee_id) AS members FROM group_membership GROUP BY group_id),
g AS (SELECT g.id AS group_id, g.mentor, CAST(coalesce(m.members, 0) AS BIGINT) AS members
      FROM mentoring_group g LEFT JOIN m ON m.group_id = g.id)
SELECT group_id, mentor, members,
       CAST(avg(members) OVER (PARTITION BY mentor) AS DECIMAL(14,4)) AS mentor_avg_members
FROM g
"""
