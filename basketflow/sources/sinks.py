"""Writers for published tables, dated snapshots and one-row run records.

Every writer overwrites whole tables or whole partitions, so a job that is
stopped and rerun leaves the same result as a single clean run.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketflow.session import shared_dir


def publish_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> None:
    """Write a result table; 'overwrite' replaces it, 'append' adds to it."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def side_table(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write a job's side table below ``output_dir`` (default: a new shared folder) and continue from that copy."""
    root = output_dir or shared_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex[:8]}")
    path = os.path.join(root, name)
    publish_table(df, path)
    return df.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def record_run(spark: SparkSession, path: str, **values) -> None:
    """Write a one-row record (e.g. as_of, high-water mark) beside a result."""
    row = {k: (str(v) if isinstance(v, (dt.date, dt.datetime)) else v) for k, v in values.items()}
    spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").parquet(path)


def read_record(spark: SparkSession, path: str) -> dict:
    rows = spark.read.parquet(path).limit(1).collect()
    return rows[0].asDict() if rows else {}


def snapshot_results(df: DataFrame, path: str, run_date, keep_days: int = 3) -> None:
    """Keep a dated copy of a result, expiring copies older than ``keep_days``.

    Copies live in ``keep_days + 1`` rotating slots keyed by the run date's
    day number; each run overwrites its own slot with dynamic partition
    overwrite, which replaces the copy from ``keep_days + 1`` days earlier.
    Reruns of one date overwrite the same slot, so they are idempotent.
    After days without a run, slots that still hold an expired copy are
    overwritten with an empty one.
    """
    spark = df.sparkSession
    day = dt.date.fromisoformat(str(run_date))
    slot = (day - dt.date(1970, 1, 1)).days % (keep_days + 1)
    (df.withColumn("run_date", F.lit(str(day)).cast("date")).withColumn("slot", F.lit(slot))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("slot").parquet(path))
    copies = spark.read.parquet(path)
    expired = copies.filter(F.col("run_date") < F.lit(str(day - dt.timedelta(days=keep_days))).cast("date"))
    empty = spark.createDataFrame([], copies.drop("slot").schema)
    for row in expired.select("slot").distinct().collect():
        empty.write.mode("overwrite").parquet(os.path.join(path, f"slot={row.slot}"))


def read_snapshots(spark: SparkSession, path: str, as_of, keep_days: int = 3) -> DataFrame:
    """The live dated copies: run dates within ``keep_days`` before ``as_of``."""
    cut = F.date_sub(F.lit(str(as_of)).cast("date"), keep_days)
    return spark.read.parquet(path).filter(F.col("run_date") >= cut).drop("slot")


def csv_snapshot(df: DataFrame, path: str, refresh: bool = True, schema=None) -> DataFrame:
    """Refresh a headed CSV copy of a result, or reuse the existing copy when ``refresh`` is off."""
    spark = df.sparkSession
    if refresh:
        df.write.mode("overwrite").option("header", True).csv(path)
    reader = spark.read.option("header", True)
    reader = reader.schema(schema or df.schema)
    return reader.csv(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


# Characters that would break a line or a field, and what stands for them in the files.
TSV_ESCAPES = [("\\", "\\s"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0")]
TSV_NULL, TSV_EMPTY = "\\N", "\\e"


def _tsv_options(encoding: str) -> dict:
    return {"sep": "\t", "header": True, "encoding": encoding, "quote": "", "escape": "",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True, "lineSep": "\n"}


def write_tsv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write tab-separated files, each with a line of column names, that replace those of the last run.

    Tabs, line breaks and backslashes inside a text are written as ``TSV_ESCAPES``
    null as ``\\N`` and an empty text as ``\\e``, so every row is one line and nothing is lost.
    """
    def escaped(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        for plain, code in TSV_ESCAPES:
            text = F.replace(text, F.lit(plain), F.lit(code))
        return F.when(text == "", TSV_EMPTY).otherwise(F.coalesce(text, F.lit(TSV_NULL))).alias(name)

    df.select(*map(escaped, df.columns)).write.mode("overwrite").options(**_tsv_options(encoding)).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8") -> DataFrame:
    """Rows written by ``write_tsv``, with the types of ``schema``."""
    rows = spark.read.options(**_tsv_options(encoding)).schema(StructType([StructField(f.name, StringType()) for f in schema])).csv(path)

    def read(field: StructField) -> Column:
        text = F.col(f"`{field.name}`")
        for plain, code in reversed(TSV_ESCAPES):
            text = F.replace(text, F.lit(code), F.lit(plain))
        return (F.when(F.col(f"`{field.name}`") == TSV_EMPTY, "").when(F.col(f"`{field.name}`") != TSV_NULL, text)
                .cast(field.dataType).alias(field.name))

    return rows.select(*map(read, schema))


def tsv_roundtrip(df: DataFrame, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Write tab-separated files and continue from what they hold."""
    write_tsv(df, path, encoding)
    return read_tsv(df.sparkSession, path, df.schema, encoding)
