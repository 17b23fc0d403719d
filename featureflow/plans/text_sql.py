"""Reference SQL for the word-count jobs, over the ``text_lines`` view."""

from featureflow.plans.sql_common import tokens_sql

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({tokens_sql()}) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_name, word, count(*) AS count
FROM (SELECT file_name, unnest({tokens_sql()}) AS word FROM text_lines)
GROUP BY file_name, word
"""

TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT line_id, {tokens_sql()} AS t FROM text_lines)
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL})
QUALIFY rank <= 10
"""

TEXT_LINE_SCAN_SQL = "SELECT file_name, line_no, value FROM text_lines"
