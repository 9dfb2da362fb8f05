"""Near-duplicate documents by MinHash with banding, exact confirmation and components.

1.  Every text becomes its set of word shingles.  Texts with equal sets fall
    into one class, represented by its smallest doc_id: copies never form pairs.
2.  Universal hash minima of the sets are cut into bands; classes that agree in
    a band share a bucket.  Two sets at the threshold miss all buckets with
    probability ``(1 - similarity ** rows) ** bands``.
3.  Inside a bucket, signatures pick the pairs whose full sets are compared.
    Buckets of any size are spread over block pairs, and a block pair returns
    a spanning forest of its links, never all of its pairs.
4.  Large-star and small-star join the links to components.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from encore.llm.blocks import bucket_blocks
from encore.llm.components import connected_components
from encore.llm.words import distinct, free_memory, map_texts, mixed, windows, word_hashes
from encore.session import ensure_checkpoint_dir
from encore.sources.tables import table_path


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as near, and how candidates are found.

    shingle: words per shingle; percent: least Jaccard similarity, in percent;
    bands, rows: of the signature; slack: how far the signature's estimate may
    lie below the threshold before a pair is skipped (five standard errors);
    block_rows: most bucket members that one task compares with each other.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 42
    rows: int = 6
    slack: float = 0.13
    block_rows: int = 1000
    seed: int = 8


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles; a shorter text is one shingle, none without words."""
    words = word_hashes(text)
    return distinct(windows(words, min(n, len(words)))) if len(words) else words


@lru_cache
def _hash_family(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and shifts of ``size`` universal hashes ``factor * x + shift`` on 32 bits."""
    rng = np.random.default_rng(seed)
    factor = rng.integers(1 << 31, size=(size, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factor, rng.integers(1 << 32, size=(size, 1), dtype=np.uint32)


def signature(items: np.ndarray, how: NearDuplicates) -> np.ndarray:
    """Minima of ``bands * rows`` universal hashes of a non-empty set."""
    factor, shift = _hash_family(how.bands * how.rows, how.seed)
    keys = (items >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(factor), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), 512):  # long texts in slices of bounded memory
        part = factor * keys[start : start + 512]
        part += shift
        np.minimum(out, part.min(axis=1), out=out)
    return out


def band_keys(signatures: np.ndarray, how: NearDuplicates) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal minima in that band."""
    cut = signatures.reshape(len(signatures), how.bands, how.rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(how.bands, dtype=np.uint64), cut.shape[:2])
    for k in range(how.rows):
        keys = mixed(keys) + cut[:, :, k]
    return mixed(keys).view(np.int64)


def _features(docs: DataFrame, how: NearDuplicates) -> DataFrame:
    def rows(texts: Iterable[bytes]) -> dict:
        sets = [shingles(t, how.shingle) for t in texts]
        some = [k for k, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        if some:
            for k, keys in zip(some, band_keys(np.stack([signature(sets[k], how) for k in some]), how), strict=True):
                bands[k] = keys
        return {
            "n_shingles": [len(s) for s in sets],
            "set_key": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            "bands": bands,
        }

    return map_texts(docs, ["doc_id"], "n_shingles long, set_key binary, bands array<long>", rows)


def _sets(docs: DataFrame, how: NearDuplicates) -> DataFrame:
    """Each doc_id's different non-empty sets: one, unless rows with different texts share the doc_id."""

    def rows(texts: Iterable[bytes]) -> dict:
        return {"items": [shingles(t, how.shingle).tobytes() for t in texts]}

    found = map_texts(docs, ["doc_id"], "items binary", rows).where("length(items) > 0")
    return found.withColumn("set_hash", F.xxhash64("items")).repartition("doc_id").dropDuplicates(["doc_id", "set_hash"])


def _links(ids: np.ndarray, sets: list[np.ndarray], minima: np.ndarray, left: np.ndarray, right: np.ndarray, how: NearDuplicates) -> list[tuple[int, int]]:
    """Spanning forest of the links between ``left`` and ``right`` members (positions in ``ids``)."""
    root = {int(k): int(k) for k in {*left.tolist(), *right.tolist()}}

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    least, found = how.percent / 100 - how.slack, []
    for at, k in enumerate(left.tolist()):
        others = right[at + 1 :] if left is right else right
        near = others[(minima[others] == minima[k]).mean(axis=1) >= least]
        for j in near.tolist():
            if ids[k] == ids[j] or top(k) == top(j):
                continue
            a, b = sets[k], sets[j]
            if 100 * min(len(a), len(b)) < how.percent * max(len(a), len(b)):
                continue
            both = len(np.intersect1d(a, b, assume_unique=True))
            if 100 * both >= how.percent * (len(a) + len(b) - both):
                root[top(k)] = top(j)
                found.append((int(ids[k]), int(ids[j])))
    return found


def _linked(members: DataFrame, how: NearDuplicates) -> DataFrame:
    """Links (a, b) among rows (cell, bucket, block, block_a, block_b, doc_id, items, set_hash)."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        at = rows.groupby(["doc_id", "set_hash"]).ngroup().to_numpy()
        _, first = np.unique(at, return_index=True)
        ids = rows["doc_id"].to_numpy()[first]
        sets = [np.frombuffer(rows["items"].iloc[k], np.uint64) for k in first]
        minima = np.stack([signature(s, how) for s in sets])
        found: set[tuple[int, int]] = set()
        for (_, a, b), part in rows.assign(at=at).groupby(["bucket", "block_a", "block_b"], sort=False):
            left = part["at"][part["block"] == a].to_numpy()
            right = left if a == b else part["at"][part["block"] == b].to_numpy()
            found.update(_links(ids, sets, minima, left, right, how))
        del sets, minima
        free_memory()
        return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")

    return members.groupBy("cell").applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that links reach, the document's own
    if it has none.  Null, empty and blank texts have no shingles and link with
    nothing, not even with each other.  Rows that repeat a doc_id and text are
    copies of each other; different texts of one doc_id join what each of them
    is near to; a row without a doc_id keeps a null component and is
    kept.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    features = _features(docs, how).checkpoint()
    classes = (
        features.where("set_key is not null and doc_id is not null")
        .groupBy("set_key", "bands")
        .agg(F.min("doc_id").alias("class_id"))
        .checkpoint()
    )
    members = classes.select(F.col("class_id").alias("doc_id"), F.explode("bands").alias("bucket"))
    shared = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("bucket_rows"),
            F.min("doc_id").alias("least"),
            F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("all"),
        )
        .where("bucket_rows > 1")
        .groupBy("bucket_rows", "least", "all")  # bands that gather the same documents need one comparison
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "bucket_rows")
        .checkpoint()
    )
    spread = bucket_blocks(members, shared, "doc_id", how.block_rows).checkpoint()
    some = spread.select("doc_id").distinct()
    cells = spread.count() // how.block_rows + 1
    sets = _sets(docs.join(some, "doc_id", "left_semi"), how)
    cell = F.pmod(F.xxhash64("bucket", "block_a", "block_b"), F.lit(cells))
    links = _linked(spread.join(sets, "doc_id").withColumn("cell", cell), how)
    components = connected_components(links, "a", "b")
    named = (
        classes.join(components, F.col("class_id") == F.col("node"), "left")
        .select(F.col("set_key").alias("_key"), F.coalesce("component", "class_id").alias("_component"))
        .checkpoint()
    )
    joined = features.join(named, F.col("set_key") == F.col("_key"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets agree to 85 percent or more."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(docs, NearDuplicates(shingle=3, percent=85, bands=36, rows=7))
