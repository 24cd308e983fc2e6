"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketflow.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and return that table.

    Later steps read the written rows, so a lost executor costs no recomputation
    and values such as generated row numbers never change between reads.
    """
    path = shared_dir(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
