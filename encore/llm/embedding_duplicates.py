"""Near-duplicate embeddings by randomised-rotation binary codes.

A unit vector is rotated at random and stored as the signs of its coordinates
with one correction factor, the inner product of the vector and its code.  The
code gives an unbiased estimate of the cosine with another vector and a bound on
its error; only pairs whose bounds leave the threshold open are recomputed in
double precision.

Candidates share a band of sign bits (from further random rotations).  A band
has more bits the more vectors there are, so that buckets of unrelated vectors keep
their size and work grows with the vectors, not with their pairs.  Two vectors at
the threshold disagree in a bit with probability ``acos(cosine) / pi`` and miss all
bands with probability ``(1 - (1 - acos(cosine) / pi) ** bits) ** bands``; there are
as many bands as it takes to bring that below ``miss``.
A pair that shares several bands is counted in the first of them only, so pairs
are never written out: each comparing task returns counts per vector and a
spanning forest of its links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.blocks import bucket_blocks
from encore.llm.components import connected_components
from encore.session import ensure_checkpoint_dir, ensure_package_on_workers
from encore.sources.tables import table_path


@dataclass(frozen=True)
class NearVectors:
    """Threshold, chance to miss a pair at it, mean size of a bucket; ``width`` is how many standard errors the bounds span."""

    cosine: float = 0.98
    miss: float = 1e-9
    bucket_rows: int = 8
    width: float = 5.0
    block_rows: int = 2000
    seed: int = 10

    def code_size(self, vectors: int) -> tuple[int, int]:
        """How many bands of how many bits tell this many vectors apart."""
        bits = min(30, max(4, math.ceil(math.log2(max(vectors, 1) / self.bucket_rows))))
        agree = (1 - math.acos(self.cosine) / math.pi) ** bits
        return math.ceil(math.log(self.miss) / math.log(1 - agree)), bits


@lru_cache(maxsize=64)
def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def band_codes(unit: np.ndarray, bands: int, bits: int, seed: int) -> np.ndarray:
    """``bands`` codes of ``bits`` signs for each row, from as many rotations as that takes."""
    size, need = unit.shape[1], bands * bits
    signs = np.hstack([unit @ rotation(size, seed + 1 + k) > 0 for k in range(-(-need // size))])[:, :need]
    return (signs.reshape(len(unit), bands, bits) @ (1 << np.arange(bits))).astype(np.int32)


def binary_codes(unit: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated rows (-1 or 1) and each row's inner product with its unit-length code."""
    turned = unit @ rotation(unit.shape[1], seed)
    signs = np.where(turned > 0, 1.0, -1.0)
    return signs.astype(np.float32), np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])


def cosine_bounds(signs: np.ndarray, factor: np.ndarray, turned: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the cosines between coded rows and rotated unit rows, pair by pair.

    The estimate ``<code, q> / <code, x>`` is unbiased over the rotations; its
    error is about ``sqrt(1 - f * f) / (f * sqrt(size - 1))`` with ``f`` the factor.
    """
    size = signs.shape[1]
    estimate = np.einsum("ij,ij->i", signs, turned) / (np.sqrt(size) * factor)
    error = width * np.sqrt(np.maximum(0.0, 1 - factor**2)) / (factor * np.sqrt(max(size - 1, 1)))
    return estimate - error, estimate + error


def _pairs(starts: np.ndarray, ends: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs i < j within runs [start, end) of sorted rows, at most about ``most`` at a time."""
    row = np.arange(ends[-1] if len(ends) else 0)
    later = np.repeat(ends, ends - starts) - row - 1
    total = np.cumsum(later)
    at = 0
    while at < len(row):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + most, "right")))
        n = later[at:to]
        left = np.repeat(row[at:to], n)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        at = to


def _compare(rows: pd.DataFrame, how: NearVectors) -> pd.DataFrame:
    """Links in the block pairs of one cell: (vec_id, other, links), where a null other only counts."""
    rows = rows.sort_values(["bucket", "block_a", "block_b"], ignore_index=True)
    change = (rows[["bucket", "block_a", "block_b"]].diff() != 0).any(axis=1).to_numpy()
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], len(rows))
    ids, weight = rows["class_id"].to_numpy(), rows["copies"].to_numpy()
    own, first, last, band = (rows[c].to_numpy() for c in ("block", "block_a", "block_b", "band"))
    # rows may differ in length: vectors of another length are zero-padded and told apart by it
    length = rows["vector"].map(len).to_numpy() // 8
    unit = np.zeros((len(rows), max(length, default=1)))
    for k, v in enumerate(rows["vector"]):
        unit[k, : length[k]] = np.frombuffer(v, np.float64)
    bands = np.stack([np.frombuffer(b, np.int32) for b in rows["bands"]])
    turned = unit @ rotation(unit.shape[1], how.seed)
    signs, factor = binary_codes(unit, how.seed)
    links, forest, root = np.zeros(len(rows), np.int64), [], {}

    def top(k: int) -> int:
        while root.setdefault(k, k) != k:
            root[k] = k = root[root[k]]
        return k

    for a, b in _pairs(starts, ends, 1 << 18):
        meet = (np.minimum(own[a], own[b]) == first[a]) & (np.maximum(own[a], own[b]) == last[a])
        meet &= length[a] == length[b]
        a, b = a[meet], b[meet]
        low, high = cosine_bounds(signs[a], factor[a], turned[b], how.width)
        a, b, sure = (x[high >= how.cosine] for x in (a, b, low >= how.cosine))
        near = sure.copy()
        near[~sure] = np.einsum("ij,ij->i", unit[a[~sure]], unit[b[~sure]]) >= how.cosine
        a, b = a[near], b[near]
        new = (bands[a] == bands[b]).argmax(axis=1) == band[a]  # the first band that the two share
        a, b = a[new], b[new]
        np.add.at(links, a, weight[b])
        np.add.at(links, b, weight[a])
        for x, y in set(zip(ids[a].tolist(), ids[b].tolist(), strict=True)):
            if top(x) != top(y):
                root[top(x)] = top(y)
                forest.append((x, y, 0))
    some = np.flatnonzero(links)
    counted = pd.DataFrame({"class_id": ids[some], "other": pd.array([None] * len(some), "Int64"), "links": links[some]})
    joined = pd.DataFrame(forest, columns=["class_id", "other", "links"]).astype({"class_id": "int64", "other": "Int64", "links": "int64"})
    return pd.concat([counted.groupby("class_id", as_index=False).agg({"other": "first", "links": "sum"}), joined])


def near_vectors(table: DataFrame, how: NearVectors = NearVectors()) -> DataFrame:
    """One row per vector of ``table`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors link if their labels are equal and their cosine reaches the
    threshold.  Null labels and vectors that are null, empty, zero or hold null
    or non-finite components link with nothing.  Equal vectors form one class
    and are compared once.  Vectors of different lengths do not link.  An empty
    table gives an empty result.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    ensure_package_on_workers(spark)
    vector = F.col("embedding").cast("array<double>")
    sound = F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
        & F.col("label").isNotNull(),
        F.lit(False),
    )
    keyed = table.select(
        "vec_id", F.when(sound, F.struct("label", vector.alias("vector"))).alias("item")
    ).withColumn("item_key", F.when(F.col("item").isNotNull(), F.sha2(F.to_json("item"), 256)))
    classes = (
        keyed.where("item_key is not null and vec_id is not null")
        .groupBy("item_key", "item")
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
        .select("item_key", "class_id", "copies", "item.label", "item.vector")
        .checkpoint()
    )

    n_bands, bits = how.code_size(classes.count())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            unit, bands = [None] * len(vectors), [None] * len(vectors)
            lengths = np.array([len(v) for v in vectors])
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                x = np.array([vectors[k] for k in at])
                x = x / np.abs(x).max(axis=1, keepdims=True)  # no overflow in the squares
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                for k, u, c in zip(at, x, band_codes(x, n_bands, bits, how.seed), strict=True):
                    unit[k], bands[k] = u.tobytes(), c.tobytes()
            codes = [np.frombuffer(b, np.int32) for b in bands]
            columns = [*(batch.column(c) for c in ("class_id", "copies", "label_key")), *map(pa.array, (unit, bands, codes))]
            yield pa.RecordBatch.from_arrays(columns, names=["class_id", "copies", "label_key", "vector", "bands", "codes"])

    coded = (
        classes.select("class_id", "copies", F.xxhash64("label").alias("label_key"), "vector")
        .mapInArrow(code, "class_id long, copies long, label_key long, vector binary, bands binary, codes array<int>")
        .checkpoint()
    )
    members = coded.select("class_id", "label_key", F.posexplode("codes").alias("band", "code")).select(
        "class_id", "band", F.xxhash64("label_key", "band", "code").alias("bucket")
    )
    shared = members.groupBy("bucket").agg(F.count("*").alias("bucket_rows")).where("bucket_rows > 1").checkpoint()
    spread = bucket_blocks(members, shared, "class_id", how.block_rows).checkpoint()
    cells = spread.count() // (2 * how.block_rows) + 1
    found = (
        spread.join(coded.select("class_id", "copies", "vector", "bands"), "class_id")
        .groupBy(F.pmod(F.xxhash64("bucket", "block_a", "block_b"), F.lit(cells)))
        .applyInPandas(lambda rows: _compare(rows, how), "class_id long, other long, links long")
        .checkpoint()
    )
    counts = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("other is not null"), "class_id", "other")
    named = (
        classes.select("item_key", "class_id", "copies")
        .join(counts, "class_id", "left")
        .join(components, F.col("class_id") == F.col("node"), "left")
        .select(
            F.col("item_key").alias("_key"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
            F.coalesce("component", "class_id").alias("_component"),
        )
        .checkpoint()
    )
    joined = keyed.select("vec_id", "item_key").join(named, F.col("item_key") == F.col("_key"), "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("_component", "vec_id"))
    return joined.select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.98 or more."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
