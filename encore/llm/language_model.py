"""Scoring texts with a bigram language model under deleted interpolation.

A word's probability mixes three estimates: its share among the followers of the
word before it, its share among all words, and the uniform one.  The weights
depend on how often the word before it was seen (in buckets of doubling size)
and are learned by expectation-maximisation on a part of the training documents
whose own counts are deleted from the estimates.

Every token needs the counts of its word and word pair over the whole corpus.
Documents are gathered into blocks of about a million tokens.  Each block asks
for its distinct keys once, cut by key range; the task of a range adds up the
counts of all blocks and answers each of them.  So what is shuffled are distinct
keys per block, no word is hot, and no task holds more than a range of keys.
Beyond 256 blocks, teams of about 256 first add up their own questions, range by
range, and ask as one; the answers come back the same way.  So the rows grow with
the blocks, not with their square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.language_id import held_out
from encore.llm.stored import stored
from encore.llm.words import mixed, word_hashes
from encore.session import ensure_package_on_workers
from encore.sources.tables import table_path

BLOCK_TOKENS = 1 << 20
BUCKETS = 48
RANGE_BITS = 8  # 256 key ranges per level, and about as many blocks whose questions one task adds up
_END = np.uint64(0x656E64)  # the token after the last word; also the context of the first word
_FINE = 8  # steps per doubling to which probabilities are rounded when held-out tokens are counted


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte place by byte place, so that the zero bytes compress away."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _token_blocks(docs: DataFrame, train: Column, deleted: Column) -> DataFrame:
    """Blocks of whole documents; a block holds either deleted documents or others.

    doc_ids, lengths and trains per document; words: sorted distinct word keys;
    tokens: 32-bit places in ``words``, document after document.
    """
    ids = f"array<{docs.schema['doc_id'].dataType.simpleString()}>"

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[bool, list] = {False: [], True: []}
        size = {False: 0, True: 0}
        number = count(TaskContext.get().partitionId() << 32)

        def flush(part: bool) -> pa.RecordBatch:
            ids, trains, tokens = zip(*waiting[part], strict=True)
            words, places = np.unique(np.concatenate(tokens), return_inverse=True)
            row = {
                "block": pa.array([next(number)]),
                "deleted": pa.array([part]),
                "train_tokens": pa.array([sum(len(t) for t, use in zip(tokens, trains, strict=True) if use)]),
                "doc_ids": pa.array([[i.as_py() for i in ids]], pa.list_(ids[0].type)),
                "lengths": pa.array([[len(t) for t in tokens]], pa.list_(pa.int64())),
                "trains": pa.array([list(trains)], pa.list_(pa.bool_())),
                "words": pa.array([words.tobytes()]),
                "tokens": pa.array([places.astype(np.uint32).tobytes()]),
            }
            waiting[part], size[part] = [], 0
            return pa.RecordBatch.from_arrays(list(row.values()), names=list(row))

        for batch in batches:
            columns = [batch.column("doc_id"), *(batch.column(c).to_pylist() for c in ("train", "deleted", "text"))]
            for doc_id, train, part, text in zip(*columns, strict=True):
                tokens = np.append(word_hashes(text), _END)
                waiting[part].append((doc_id, train, tokens))
                size[part] += len(tokens)
                if size[part] >= BLOCK_TOKENS:
                    yield flush(part)
        for part in (False, True):
            if waiting[part]:
                yield flush(part)

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select("doc_id", train.alias("train"), (train & deleted).alias("deleted"), text).mapInArrow(
        gather,
        f"block long, deleted boolean, train_tokens long, doc_ids {ids}, lengths array<long>, trains array<boolean>, words binary, tokens binary",
    )


def _keys(words: bytes, tokens: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of a block's words and pairs, and per token the place of its word, context and pair.

    The lowest bit tells words (0) from pairs (1).
    """
    word = np.frombuffer(words, np.uint64)
    at = np.frombuffer(tokens, np.uint32).astype(np.int64)
    before = np.roll(at, 1)
    starts = np.cumsum(lengths) - lengths
    before[starts] = np.searchsorted(word, _END)
    pair = mixed(mixed(word)[before] + word[at]) | np.uint64(1)
    single = mixed(word) & ~np.uint64(1)
    keys, place = np.unique(np.concatenate([single, pair]), return_inverse=True)
    return keys, place[at], place[before], place[len(word) :]


def _ranges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal key ranges begins in the sorted keys, and the end."""
    edges = np.array([(k << 64) // parts for k in range(parts)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _questions(blocks: DataFrame, parts: int) -> DataFrame:
    """Per block and key range: the keys, and how often they occur in the block's training documents."""

    def ask(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"])
                keys, word, _, pair = _keys(row["words"], row["tokens"], lengths)
                train = np.repeat(row["trains"], lengths)
                counts = np.bincount(word[train], minlength=len(keys)) + np.bincount(pair[train], minlength=len(keys))
                cut = _ranges(keys, parts)
                some = np.flatnonzero(np.diff(cut))
                slices = [slice(cut[p], cut[p + 1]) for p in some]
                columns = [
                    pa.array(some, pa.int64()),
                    pa.array([row["block"]] * len(some), pa.int64()),
                    pa.array([row["deleted"]] * len(some)),
                    pa.array([_packed(keys[s]) for s in slices], pa.binary()),
                    pa.array([counts[s].astype(np.uint32).tobytes() for s in slices], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "deleted", "keys", "counts"])

    return blocks.mapInArrow(ask, "part long, block long, deleted boolean, keys binary, counts binary")


_ANSWER = "part long, block long, deleted boolean, total binary, removed binary, n_types long"


def _added_up(rows: pd.DataFrame) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Distinct keys of some questions, each question's places in them, and their total and deleted counts."""
    keys = [_unpacked(k) for k in rows["keys"]]
    sizes = [len(k) for k in keys]
    if "gone" in rows:  # asked by a team
        own, gone = (np.concatenate([np.frombuffer(c, np.int64) for c in rows[name]]) for name in ("counts", "gone"))
    else:
        own = np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"]])
        gone = np.where(np.repeat(rows["deleted"].to_numpy(bool), sizes), own, 0)
    every, place = np.unique(np.concatenate(keys), return_inverse=True)
    total, removed = (np.bincount(place, n, minlength=len(every)).astype(np.int64) for n in (own, gone))
    return every, np.split(place, np.cumsum(sizes)[:-1]), total, removed


def _replies(rows: pd.DataFrame, places: list[np.ndarray], total: np.ndarray, removed: np.ndarray, n_types: int) -> pd.DataFrame:
    """One answer per question, in the order of its keys; the first one carries ``n_types``."""
    return pd.DataFrame(
        {
            "part": rows["part"].to_numpy(),
            "block": rows["block"].to_numpy(),
            "deleted": rows["deleted"].to_numpy(),
            "total": [total[p].tobytes() for p in places],
            "removed": [removed[p].tobytes() if d else b"" for p, d in zip(places, rows["deleted"], strict=True)],
            "n_types": [n_types] + [0] * (len(rows) - 1),
        }
    )


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Counts over all blocks for the keys of one range."""
    every, places, total, removed = _added_up(rows)
    return _replies(rows, places, total, removed, int(((every & np.uint64(1) == 0) & (total > 0)).sum()))


def _asked_as_one(level: int, bits: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The questions of a team about one key range, added up and cut into finer ranges."""

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        every, _, total, removed = _added_up(rows)
        cut = _ranges(every << np.uint64(bits * level), 1 << bits)
        some = np.flatnonzero(np.diff(cut))
        slices = [slice(cut[p], cut[p + 1]) for p in some]
        return pd.DataFrame(
            {
                "part": (int(rows["part"].iloc[0]) << bits) + some,
                "block": rows["team"].iloc[0],
                "deleted": True,
                "keys": [_packed(every[s]) for s in slices],
                "counts": [total[s].tobytes() for s in slices],
                "gone": [removed[s].tobytes() for s in slices],
            }
        )

    return ask


def _passed_on(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """A team's answers about one key range, dealt to the questions that it had added up."""
    _, places, _, _ = _added_up(rows)
    total, removed = (_looked_up(answers, name, "finer") for name in ("total", "removed"))
    return _replies(rows, places, total, removed, int(answers["n_types"].sum()))


def _answers(questions: DataFrame, blocks: int, level: int = 1) -> DataFrame:
    """Counts over the whole corpus for every question of ``blocks`` blocks or teams."""
    if blocks <= 1 << RANGE_BITS:
        return stored(questions.groupBy("part").applyInPandas(_answer, _ANSWER))
    teams = -(-blocks >> RANGE_BITS)
    asked = questions.withColumn("team", F.pmod(F.xxhash64(F.lit(level), "block"), F.lit(teams)))
    joint = asked.groupBy("part", "team").applyInPandas(
        _asked_as_one(level, RANGE_BITS), "part long, block long, deleted boolean, keys binary, counts binary, gone binary"
    )
    answers = _answers(stored(joint), teams, level + 1).select(
        F.shiftright("part", RANGE_BITS).alias("part"), F.col("block").alias("team"), F.col("part").alias("finer"), "total", "removed", "n_types"
    )
    return stored(asked.groupBy("part", "team").cogroup(answers.groupBy("part", "team")).applyInPandas(_passed_on, _ANSWER))


def _looked_up(answers: pd.DataFrame, column: str, ranges: str = "part") -> np.ndarray:
    """Answered counts in the order of the sorted keys that were asked for."""
    return np.frombuffer(b"".join(answers.sort_values(ranges)[column]), np.int64)


def _bucket(count: np.ndarray) -> np.ndarray:
    """Bucket of a context by how often it was seen: 0, 1, 2-3, 4-7, ..."""
    return np.minimum(np.ceil(np.log2(count + 1)).astype(np.int64), BUCKETS - 1)


def _tally(tokens_left: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Counts of deleted tokens by context bucket and rounded estimates from all other training documents."""

    def tally(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        _, word, context, pair = _keys(row["words"], row["tokens"], np.asarray(row["lengths"]))
        left = _looked_up(answers, "total") - _looked_up(answers, "removed")
        seen = left[context]
        with np.errstate(divide="ignore"):
            follows = np.log2(left[pair] / np.maximum(seen, 1))
            alone = np.log2(left[word] / max(tokens_left, 1))
        steps = [np.where(np.isfinite(x), np.rint(-x * _FINE), -1).astype(np.int64) for x in (follows, alone)]
        table = pd.DataFrame({"bucket": _bucket(seen), "follows": steps[0], "alone": steps[1]})
        return table.value_counts().reset_index(name="n")

    return tally


def learn_weights(tally: pd.DataFrame, n_types: int, rounds: int = 200) -> np.ndarray:
    """Mixture weights (bucket x [pair, word, uniform]) by expectation-maximisation on held-out counts.

    ``follows`` and ``alone`` are estimates in negative steps of a doubling, -1
    for 0.  A bucket without held-out tokens keeps the weights of all tokens.
    """
    bucket, count = tally["bucket"].to_numpy(np.int64), tally["n"].to_numpy(float)
    steps = tally[["follows", "alone"]].to_numpy(float)
    chance = np.column_stack([np.where(steps < 0, 0.0, 2.0 ** (-steps / _FINE)), np.full(len(tally), 1 / (n_types + 1))])

    def fit(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        for _ in range(rounds):
            share = weights * chance[rows]
            share *= (count[rows] / share.sum(axis=1))[:, None]
            weights = (share.sum(axis=0) + 1e-3) / (count[rows].sum() + 3e-3)  # no weight reaches 0
        return weights

    start = fit(np.arange(len(tally)), np.full(3, 1 / 3)) if len(tally) else np.full(3, 1 / 3)
    return np.stack([fit(r, start) if len(r := np.flatnonzero(bucket == b)) else start for b in range(BUCKETS)])


def _score(weights: np.ndarray, n_tokens: int, n_types: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Scores of a block's documents."""

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        lengths = np.asarray(row["lengths"])
        _, word, context, pair = _keys(row["words"], row["tokens"], lengths)
        total = _looked_up(answers, "total")
        seen, known = total[context], total[word]
        mix = weights[_bucket(seen)]
        chance = mix[:, 0] * total[pair] / np.maximum(seen, 1) + mix[:, 1] * known / max(n_tokens, 1) + mix[:, 2] / (n_types + 1)
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame(
            {
                "doc_id": row["doc_ids"],
                "trained": row["trains"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat((known > 0).astype(np.int64), starts),
                "train_tokens": n_tokens,
                "base_score": np.add.reduceat(np.log10((known + 1) / (n_tokens + n_types + 1)), starts),
                "score": np.add.reduceat(np.log10(chance), starts),
            }
        )

    return score


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text), learned from the rows where ``train`` holds.

    doc_id, trained, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (add-one word model) and score.  All
    unseen words count as one further type.  Null and empty texts are the end
    alone; repeated rows are scored, and learned from, each; without training
    rows only the uniform estimate is left; an empty table gives an empty result.
    """
    ensure_package_on_workers(docs.sparkSession)
    deleted = F.pmod(F.xxhash64(F.lit("deleted"), "doc_id"), F.lit(16)) == 0
    blocks = stored(_token_blocks(docs, train, deleted))
    size = blocks.agg(F.count("*"), F.sum("train_tokens"), F.sum(F.when(F.col("deleted"), F.col("train_tokens")))).first()
    n_blocks, n_tokens, n_deleted = (int(x or 0) for x in size)
    answers = _answers(_questions(blocks, min(max(n_blocks, 1), 1 << RANGE_BITS)), n_blocks)
    n_types = int(answers.agg(F.sum("n_types")).first()[0] or 0)
    tally = (
        blocks.where("deleted")
        .groupBy("block")
        .cogroup(answers.where("deleted").groupBy("block"))
        .applyInPandas(_tally(n_tokens - n_deleted), "bucket long, follows long, alone long, n long")
        .groupBy("bucket", "follows", "alone")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # rounded estimates: its size does not grow with the corpus
    )
    weights = learn_weights(tally, n_types)
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(
            _score(weights, n_tokens, n_types),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, trained boolean, n_tokens long, n_known long,"
            " train_tokens long, base_score double, score double",
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    scored = score_texts(docs, ~held_out(folds=7, fold=2))
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
