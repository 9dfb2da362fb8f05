"""Writing result tables.

Jobs write Parquet with ``mode("overwrite")`` so a rerun replaces the earlier
output atomically per table, then hand back a DataFrame that reads the written
files: later steps start from the stored table instead of recomputing the
lineage, and a lost executor only costs the tasks of the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from encore.session import ensure_checkpoint_dir


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partitions: int | None = None) -> None:
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    elif fmt == "parquet":
        writer = writer.option("compression", "zstd")  # long ids hardly shrink under the default codec
    writer.format(fmt).save(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
    return reader.format(fmt).load(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a compressed table below the session's checkpoint folder, and read again."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{uuid.uuid4()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
