"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import run_folder


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no more than their own work.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
