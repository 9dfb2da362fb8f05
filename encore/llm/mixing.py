"""Mixing sources to target weights, block by block.

The words of a source form one stream, cut into blocks of a fixed length.  The
mix is a row of output slots, dealt into shards.  Each shard draws how many of
its slots every source gets (a multinomial draw, bounded by what the source's
target has left, so that the totals meet the targets).  A source's slots count
through its blocks in a pseudorandom permutation, a new one for each pass over
the source, and slots and blocks are joined by block number.

Only per-source figures (one row per source and shard) reach Spark's driver: a
mixture names its sources, so their number is bounded by configuration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.running import running_total
from encore.llm.words import WORD, mixed, word_count
from encore.session import ensure_checkpoint_dir, ensure_package_on_workers
from encore.sources.tables import table_path

WEIGHTS = (3.0, 1.0, 2.0)


@dataclass(frozen=True)
class Mixture:
    """How to mix.

    weights: of the sources in code point order, null last, repeating;
    share: words of the mix as a share of all words; most_passes: upper bound
    of a source's target, in times its size; block_words: words per block;
    shard_blocks: blocks per output shard; seed: of draws and permutations.
    """

    weights: Sequence[float] = WEIGHTS
    share: float = 1.5
    most_passes: float = 2.0
    block_words: int = 512
    shard_blocks: int = 1 << 16
    seed: int = 20


def fill_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess is reshared."""
    targets, free = np.zeros(len(sizes)), sizes > 0
    left = min(total, most * float(sizes.sum()))
    while free.any():
        share = np.where(free, left * weights / weights[free].sum(), 0.0)
        over = free & (share > most * sizes)
        if not over.any():
            return np.where(free, share, targets)
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        free &= ~over
    return targets


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Pseudorandom permutation of 0..count-1, one per ``key``, applied element by element.

    A four-round Feistel network permutes the smallest square power of two that
    holds ``count``; numbers that fall outside walk on until they are inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(count, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in (3, 2, 1, 0) if inverse else (0, 1, 2, 3):
            salt = k * np.uint64(4) + np.uint64(turn)
            if inverse:
                left, right = right ^ (mixed(mixed(salt) + left) & m), left
            else:
                left, right = right, left ^ (mixed(mixed(salt) + right) & m)
        out[todo] = (left << h) | right
        todo = out >= count.astype(np.uint64)
    return out.astype(np.int64)


def draw_shards(slots: np.ndarray, shard_blocks: int, seed: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per shard, the slots drawn for every source; over all shards they add up to ``slots``."""
    rng, left, shard = np.random.default_rng(seed), slots.astype(np.int64).copy(), 0
    while left.sum() > 0:
        drawn = np.zeros_like(left)
        need = min(shard_blocks, int(left.sum()))
        while need > 0:
            rest = left - drawn
            drawn += np.minimum(rng.multinomial(need, rest / rest.sum()), rest)
            need = min(shard_blocks, int(left.sum())) - int(drawn.sum())
        yield shard, drawn
        left -= drawn
        shard += 1


def _plan(sources: pd.DataFrame, how: Mixture) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Targets and block figures per source, and the drawn slots per shard and source."""
    size = sources["source_size"].to_numpy(np.int64)
    weights = np.resize(np.asarray(how.weights, float), len(size))
    target = fill_targets(size, weights, how.share * float(size.sum()), how.most_passes)
    words, block = np.rint(target).astype(np.int64), how.block_words
    blocks = -(-size // block)
    passes = words // np.maximum(size, 1)
    rest = words - passes * size
    number = np.arange(len(size), dtype=np.int64)
    key = number * (1 << 20) + passes
    short = block * blocks - size  # words that the last block lacks
    rank = permuted(np.maximum(blocks - 1, 0), np.maximum(blocks, 1), key, inverse=True)
    early = -(-rest // block) > rank  # the short block comes within the last pass's part
    slots = passes * blocks + np.where(early, -(-(rest + short) // block), -(-rest // block))
    plan = sources.assign(
        number=number, target=target, blocks=blocks, passes=passes, rest=rest, short=short, short_rank=rank
    )
    drawn, first = [], np.zeros(len(size), np.int64)
    for shard, counts in draw_shards(slots, how.shard_blocks, how.seed):
        drawn += [(shard, int(s), int(first[s]), int(counts[s])) for s in np.flatnonzero(counts)]
        first += counts
    return plan, pd.DataFrame(drawn, columns=["shard", "number", "first_slot", "n_slots"], dtype="int64")


def mix_documents(docs: DataFrame, how: Mixture = Mixture()) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (doc_id, text, source) as two tables.

    documents: row_id, doc_id, text_key, size, source_size, target, one row per
    row of ``docs``; pieces: row_id, shard, slot, pass, first_word, n_words, one
    row for each part of a document that a slot takes.

    Null sources form one source, null and empty texts have no words and are
    never taken, repeated rows are documents of their own, and an empty table
    gives two empty tables.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ensure_package_on_workers(spark)
    sized = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_key"), word_count("text").alias("size")
    ).checkpoint()
    sized = sized.withColumn("row_id", F.monotonically_increasing_id())  # fixed, as the checkpoint is
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.col("source").asc_nulls_last())
    ).toPandas()
    plan, drawn = _plan(sources, how)
    plan["source"] = plan["source"].astype(object).where(plan["source"].notna(), None)
    figures = F.broadcast(
        spark.createDataFrame(
            list(plan.itertuples(index=False, name=None)),
            "by_source string, source_size long, number long, target double, blocks long, passes long, rest long,"
            " short long, short_rank long",
        )
    )
    rows = sized.join(figures, F.col("source").eqNullSafe(F.col("by_source")))

    block = how.block_words
    placed = running_total(
        rows.where("size > 0").select("row_id", "doc_id", "text_key", "number", "size"),
        ["number"],
        ["doc_id", "text_key", "row_id"],
        "size",
        "start",
    )
    ends = F.col("start") + F.col("size")
    parts = placed.withColumn(
        "block", F.explode(F.sequence(F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}")))
    ).select(
        "row_id",
        "number",
        "block",
        "start",
        F.greatest("start", F.col("block") * block).alias("from_word"),
        F.least(ends, (F.col("block") + 1) * block).alias("to_word"),
    )

    @F.pandas_udf("long")
    def block_of(rank: pd.Series, count: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(rank.to_numpy(), count.to_numpy(), key.to_numpy()))

    counted = spark.createDataFrame(drawn, "shard long, number long, first_slot long, n_slots long")
    slots = (
        counted.withColumn("slot", F.explode(F.expr("sequence(first_slot, first_slot + n_slots - 1)")))
        .join(figures.drop("by_source"), "number")
        .withColumns({"pass": F.expr("slot div blocks"), "rank": F.expr("slot % blocks")})
        .withColumn("block", block_of("rank", "blocks", F.col("number") * (1 << 20) + F.col("pass")))
    )
    before = F.col("rank") * block - F.when(F.col("rank") > F.col("short_rank"), F.col("short")).otherwise(0)
    whole = F.col("pass") < F.col("passes")
    slots = slots.select(
        "shard", "number", "slot", "pass", "block", F.when(whole, block).otherwise(F.col("rest") - before).alias("take")
    )
    until = F.least("to_word", F.col("block") * block + F.col("take"))
    pieces = (
        parts.join(slots, ["number", "block"])
        .select(
            "row_id",
            "shard",
            "slot",
            "pass",
            (F.col("from_word") - F.col("start")).alias("first_word"),
            (until - F.col("from_word")).alias("n_words"),
        )
        .where("n_words > 0")
    )
    return rows.select("row_id", "doc_id", "text_key", "size", "source_size", "target"), pieces


def mixed_texts(docs: DataFrame, how: Mixture = Mixture()) -> DataFrame:
    """The mix as documents: the columns of ``docs``, one row per document and pass that takes words of it.

    A document taken whole keeps its text; otherwise the text holds the taken
    words with the white space after them, in order, and ``n_chars`` (if there
    is such a column) its new length.  Rows equal in doc_id and text share the
    parts drawn for one of them.
    """
    rows, pieces = mix_documents(docs, how)
    rows = rows.groupBy("doc_id", "text_key", "size").agg(F.min("row_id").alias("row_id"))
    taken = (
        pieces.groupBy("row_id", "pass")
        .agg(F.sum("n_words").alias("words"), F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("spans"))
        .join(rows, "row_id")
        .select(
            F.col("doc_id").alias("_id"),
            F.col("text_key").alias("_key"),
            F.when(F.col("words") < F.col("size"), F.col("spans")).alias("_spans"),
        )
    )
    words = F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(
        F.flatten(F.transform("_spans", lambda s: F.slice(words, s["first_word"].cast("int") + 1, s["n_words"].cast("int")))),
        "",
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    out = docs.join(taken, same)
    out = out.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times all documents takes of each document."""
    rows, pieces = mix_documents(spark.read.parquet(table_path(data_dir, "documents")))
    taken = pieces.groupBy(F.col("row_id").alias("taken_row")).agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, F.col("row_id") == F.col("taken_row"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )
