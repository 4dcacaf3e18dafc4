"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dugout.session import fresh_output_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder under the shared folder, and read back.

    Later steps then read the stored rows instead of computing them again, and
    an executor that is lost takes none of them with it.
    """
    path = fresh_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
