"""Streaming ingest of play-count rows into the clean plays table.

Rows arrive in ordinal order, a repeated listener-song pair later than its
first row.  Each micro-batch is handled in ``foreachBatch``:

1. ids are trimmed and the batch keeps its smallest-ordinal row per pair
   (a map-side combined aggregation, null ids equal to null);
2. pairs already stored by *earlier* batches are removed with a left-anti
   join against the table, so a later row never replaces a kept one;
3. the rows are written to the table folder ``batch=<id>`` with overwrite.

Step 3 makes every batch idempotent: after a crash Spark replays the batch
with the same id and source offsets (kept in the checkpoint folder), which
rewrites the same folder instead of appending a second copy.  Step 2 only
reads folders of smaller batch ids (partition pruning), so a replay never
sees its own earlier partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators.clean import PLAY_COLUMNS, keep_first, trim_ids

BATCH_COL = "batch"


def _has_batches(spark: SparkSession, table_path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and any(
        s.getPath().getName().startswith(f"{BATCH_COL}=") for s in fs.listStatus(jvm_path)
    )


def clean_batch(batch: DataFrame) -> DataFrame:
    """Trimmed ids and the smallest-ordinal row per pair inside one batch."""
    trimmed = trim_ids(batch.select(*PLAY_COLUMNS), ["user_id", "song_id"])
    return keep_first(trimmed, ["user_id", "song_id"], ["ordinal"], ["play_count"]).select(*PLAY_COLUMNS)


def batch_writer(table_path: str):
    """The ``foreachBatch`` function that appends one batch's new pairs to ``table_path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = clean_batch(batch)
        if _has_batches(spark, table_path):
            stored = spark.read.parquet(table_path).where(F.col(BATCH_COL) < batch_id).select("user_id", "song_id")
            fresh = fresh.join(stored, fresh["user_id"].eqNullSafe(stored["user_id"]) & fresh["song_id"].eqNullSafe(
                stored["song_id"]), "left_anti")
        target = table_path.rstrip("/") + f"/{BATCH_COL}={batch_id}"
        fresh.write.mode("overwrite").parquet(target)

    return write


def start_play_ingest(
    stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest of a streaming DataFrame of raw play rows into ``table_path``.

    ``checkpoint_path`` holds the source offsets and commit log; restarting
    with the same path resumes after the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(batch_writer(table_path)).option("checkpointLocation", checkpoint_path)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean plays written so far, without the batch column."""
    return spark.read.parquet(table_path).select(*PLAY_COLUMNS)
