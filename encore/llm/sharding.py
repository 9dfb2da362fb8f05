"""Sharding by rendezvous hashing over weighted shards.

Every shard scores every record key by ``-weight / ln(u)`` with ``u`` a uniform
number from a hash of key and shard; the highest score takes the record.  The
other shards' scores do not depend on how many shards there are, so a new shard
only takes records into itself and a removed one only gives its own away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.running import running_total
from encore.session import ensure_checkpoint_dir
from encore.sources.tables import table_path

SHARDS = 8


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """Shard number (from 0) of a record key; shards take shares in proportion to ``weights``.

    A null key is hashed like any other value, so all null keys share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above 0")
    key = F.col(key) if isinstance(key, str) else key
    text = F.coalesce(key.cast("string"), F.lit("\0"))

    def score(shard: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11)  # 53 bits, exact in a double
        return F.lit(-float(weights[shard])) / F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53)))

    scores = [F.struct(score(k).alias("score"), F.lit(-k).alias("shard")) for k in range(len(weights))]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best["shard"]).cast("int")


def shard_records(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every record: key, size (UTF-8 bytes + 1), text_crc32, shard and slot.

    ``slot`` counts the records of a shard without gaps from 0 in a fixed order.
    A null text counts as empty.  Rows with a repeated or null key share a shard
    and get slots of their own; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    data = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(data) + 1).cast("bigint").alias("size"),
        F.crc32(data.cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
    ).checkpoint()
    return running_total(placed, ["shard"], [key, "text_crc32", "size"], 1, "slot")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Write the records below ``path``, one folder ``shard=k`` per shard."""
    docs.withColumn("shard", rendezvous_shard(key, weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards 0 to 7 of all documents, and the shard each would have if there were one more."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    placed = shard_records(docs, [1.0] * SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
