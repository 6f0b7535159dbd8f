"""Intermediates that are written once and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlab.session import output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and go on from the written copy.

    A lost executor then costs no recomputation, and Spark knows the size of
    the copy, so it broadcasts it in later joins exactly when it is small.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
