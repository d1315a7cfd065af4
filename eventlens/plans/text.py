"""Word-count jobs over landed text documents (table ``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import aggregates
from eventlens.operators.ordered import plan_chunks, planning_sample
from eventlens.operators.ordered import rows_per_chunk as session_rows_per_chunk
from eventlens.sinks.files import written
from eventlens.sources.landed import read_lines


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "text_lines")


TOKENS_SQL = r"""
SELECT seq, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
FROM text_lines
"""

LINE_TOKEN_ARRAYS_SQL = TOKENS_SQL

BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS "count" FROM (SELECT unnest(tokens) AS word FROM ({TOKENS_SQL}))
GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS "count"
FROM (SELECT seq, unnest(tokens) AS word, unnest(range(len(tokens))) AS pos
      FROM ({TOKENS_SQL}))
"""


def line_token_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's ordered list of space-separated tokens."""
    return aggregates.line_tokens(text_lines(spark, data_dir))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct word over all lines, written as a table."""
    return written(aggregates.word_count(text_lines(spark, data_dir)), "word-count")


def running_word_count(spark: SparkSession, data_dir: str,
                       rows_per_chunk: int | None = None) -> DataFrame:
    """For each word occurrence in line order, that word's count so far.

    Chunks of line seq are planned from the token occurrences, so each chunk of a common word
    holds about ``rows_per_chunk`` occurrences at most.
    """
    lines = text_lines(spark, data_dir)
    size = rows_per_chunk or session_rows_per_chunk(spark)
    tokens = lines.agg(F.sum(F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1)).first()[0]
    chunking = plan_chunks(lines, "seq", size, total_rows=tokens or 0,
                           sample=aggregates.word_occurrences(planning_sample(lines, size)))
    return aggregates.running_word_count(lines, chunking)
