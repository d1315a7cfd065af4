"""Landed text files: one row per line with its arrival order.

Landing jobs store each line with ``seq`` (arrival order: unique, increasing, with gaps) and the
``path`` of the file it landed in. Order-dependent operators read ``seq``; a DataFrame itself
has no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LINES_SCHEMA = "seq bigint, path string, line string"


def table_path(data_dir: str, table: str) -> str:
    """Location of a parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def stream_path(data_dir: str, table: str) -> str:
    """Files of a table for a stream. A pattern, since a stream opens a lone file only through one."""
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def read_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Landed lines (``seq``, ``path``, ``line``) of one landing table."""
    return read_table(spark, data_dir, table).select("seq", "path", "line")


def stream_lines(spark: SparkSession, data_dir: str, table: str,
                 files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """The same landing table read as a stream of files.

    The table may be one file or a folder of part files; files landed later are picked up by
    later micro-batches. A micro-batch may be limited by the number or by the size of its files.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(stream_path(data_dir, table))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as landed lines, for data that carries no order column.

    ``seq`` numbers all lines from 0, file after file by name. A text scan exposes no line number,
    but it reads files in blocks: lines are counted per block, the counts before a block give its
    first number, and each block is numbered by itself. So one large file is numbered by many tasks.
    This only holds for batch reads; streams must carry their own ``seq``.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_scanned"))
    before = Window.orderBy("path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = raw.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_lines")).select(
        "path", "_block", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("path", "_block").orderBy("_scanned")) - 1
    return (raw.withColumn("_place", place).join(blocks, ["path", "_block"])
            .select((F.col("_first") + F.col("_place")).cast("bigint").alias("seq"), "path", "line"))
