"""DuckDB SQL stating what the streaming jobs return once all rows have arrived."""

OVERDUE_QUESTIONS_SQL = """
SELECT q.id AS question_id, q.mentee_id, q.posted_date + INTERVAL 7 DAY AS deadline
FROM question q
WHERE q.posted_date + INTERVAL 7 DAY <= (SELECT max(posted_date) FROM question)
  AND NOT EXISTS (SELECT 1 FROM answer a WHERE a.question_id = q.id
                  AND a.answered_date <= q.posted_date + INTERVAL 7 DAY)
"""
