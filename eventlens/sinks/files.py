"""Labelled file outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import run_folder, session_setting

# Up to so many labels, a task keeps a file open for each instead of sorting its rows by label.
OPEN_LABELS = ("spark.sql.maxConcurrentOutputFileWriters", "8")


def write_labelled(df: DataFrame, out_dir: str, label: str = "label",
                   fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write rows under one sub-folder per label (``label=<value>``) in a single pass."""
    with session_setting(df.sparkSession, *OPEN_LABELS):
        df.write.mode(mode).format(fmt).partitionBy(label).save(out_dir)


def written_apart(df: DataFrame, job: str, label: str = "output") -> DataFrame:
    """Write the rows of each label to a folder of their own for this run, and return all of them."""
    folder = run_folder(df.sparkSession, job)
    write_labelled(df, folder, label)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write the result of ``job`` as a table in a folder of this run, and return it read back."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
