"""Packing tokenised documents into training sequences by the sum-of-squares rule.

Documents become token ids followed by one separator; those longer than a
sequence are cut into full pieces and a rest.  A piece goes to the open sequence
(or a new one) that leaves the sum over all gaps of the squared number of open
sequences with that gap smallest, which keeps gaps of every size in stock.
Pieces are placed longest first, in cells of a few thousand pieces by a hash of
their document, so every cell is packed in its own task.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_uppercase
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.words import free_memory, small_batches
from encore.session import ensure_checkpoint_dir, ensure_package_on_workers
from encore.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 2048
CELL_PIECES = 4000
SEPARATOR = b"\0\0\0\0"  # token id 0


def vocabulary(path: str | None = None) -> str:
    """Text of a tokenizer file, by default the 49k word vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class WordTokens:
    """Token ids (as little-endian 32-bit bytes) of the stretches of text between spaces.

    The vocabulary never joins text across a space, so a text's ids are those of
    its stretches in a row; most stretches have been seen before.  Nor does it join
    letters with punctuation or tell capitals apart, so a word is looked up without
    its first capital and the marks after it.

    The table of known words stays with the worker from task to task.  It has two
    halves: when the recent one is full it becomes the older one, from which only
    words that occur again are taken over.
    """

    MARK = "\x01"
    MARKS = "!#$%&*,.:;?"
    CAPITALS = frozenset(ascii_uppercase)
    LONGEST = 64  # characters of a word that is remembered

    def __init__(self, definition: str, special: bool = True, most: int = 1 << 17):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not special
        self.most = most
        self.mark = self._ids(self.MARK)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        apart = [*self._ids("an"), *self._ids("of")]
        self.folds = [*self._ids("An,")] == [*self._ids("an"), *self._ids(",")]
        if len(self.mark) != 1 or any([*self._ids(t)] != apart for t in ("an of", " an  of ", "an\nof")):
            raise ValueError("this vocabulary has tokens for white space or across it")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one call, with a mark of one token between them."""
        ids = self._ids(f" {self.MARK} ".join(words))
        cuts = np.flatnonzero(ids == self.mark[0])
        if len(cuts) != len(words) - 1:  # a word holds the mark itself
            self.recent.update((w, self._ids(w).tobytes()) for w in words)
            return
        data = ids.tobytes()
        starts, ends = [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), len(data)]
        self.recent.update((w, data[a:b]) for w, a, b in zip(words, starts, ends, strict=True))

    def _look_up(self, words: Iterable[str]) -> None:
        """Bring the words into the recent half of the table."""
        new = []
        for w in set(words).difference(self.recent):
            if (ids := self.older.get(w)) is None:
                new.append(w)
            else:
                self.recent[w] = ids
        for start in range(0, len(new), 100):
            self._learn(new[start : start + 100])

    def _split(self, stretch: str) -> tuple[str, str]:
        """A stretch as a word to look up and the marks after it."""
        word = stretch.rstrip(self.MARKS)
        if not self.folds or not word.isalpha():
            return stretch, ""
        if word[0] in self.CAPITALS:
            return word[0].lower() + word[1:], stretch[len(word) :]
        return word, stretch[len(word) :]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; the words that are new are encoded together."""
        stretches = [text.replace("\n", " ").split(" ") for text in texts]
        split = {s: self._split(s) for s in set(chain.from_iterable(stretches))}
        if len(self.recent) > self.most:
            self.older, self.recent = self.recent, {}
        self._look_up(chain.from_iterable(split.values()))
        known = self.recent
        ids = {s: known[word] + known[marks] for s, (word, marks) in split.items()}
        for word in [w for w, _ in split.values() if len(w) > self.LONGEST]:
            known.pop(word, None)
        return [b"".join(map(ids.__getitem__, part)) for part in stretches]


@lru_cache(maxsize=1)
def word_tokens(definition: str, special: bool = True) -> WordTokens:
    """The table of this process, made once and kept."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordTokens(definition, special)


def token_pieces(
    docs: DataFrame,
    definition: str,
    capacity: int = CAPACITY,
    keep_ids: bool = False,
    special: bool = True,
    keep_table: bool = True,
) -> DataFrame:
    """Documents (doc_id, text) as pieces: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    A null or empty text is the separator alone.  A text of any length is encoded
    whole and then cut.  ``ids`` holds little-endian 32-bit token ids.  The
    vocabulary's special strings become their single tokens, as in a plain call of
    the tokenizer; with ``special`` off they are ordinary text.  The table of known words
    (about 100 MB in each Python worker) waits for the worker's next task unless
    ``keep_table`` is off.
    """
    ensure_package_on_workers(docs.sparkSession)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(definition, special)
        for batch in small_batches(batches):
            at, piece, length, crc, ids = [], [], [], [], []
            for k, data in enumerate(tokens.encode([text or "" for text in batch.column("text").to_pylist()])):
                data += SEPARATOR
                for n, begin in enumerate(range(0, len(data), step)):
                    part = data[begin : begin + step]
                    at.append(k)
                    piece.append(n)
                    length.append(len(part) // 4)
                    crc.append(crc32(part))
                    if keep_ids:
                        ids.append(part)
            number = pa.array(piece, pa.int32())
            start = pa.array(np.array(piece, np.int64) * capacity)
            columns = [batch.column("doc_id").take(pa.array(at, pa.int64())), number, start, pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.binary())] * keep_ids, names=names)
        if not keep_table:
            del tokens
            word_tokens.cache_clear()
        free_memory()

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece under the sum-of-squares rule, longest piece first."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by gap
    count = np.zeros(capacity + 1, np.int64)
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        # change of the sum of squares if the piece goes into gap size + left; a new sequence is the last choice
        change = 2 * (count[: capacity - size + 1] - count[size:]) + 2
        change[0] -= 1  # a full sequence has no gap
        change[count[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * count[capacity - size] + 1 if size < capacity else 0
        left = int(change.argmin())
        if left == capacity - size:
            place, made = made, made + 1
        else:
            place = open_bins[size + left].pop()
            count[size + left] -= 1
        bins[k], offsets[k] = place, capacity - size - left
        if left:
            open_bins[left].append(place)
            count[left] += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, cell_pieces: int = CELL_PIECES) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with ``sequence_id`` and ``offset``, gapless from 0.

    Repeated rows are pieces of their own; an empty table stays empty.
    """
    ensure_package_on_workers(pieces.sparkSession)
    ensure_checkpoint_dir(pieces.sparkSession)
    fixed = pieces.checkpoint()
    cells = fixed.count() // cell_pieces + 1

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        bins, offsets = pack(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="cell").assign(sequence_id=rows["cell"].to_numpy() * (1 << 32) + bins, offset=offsets)

    cell = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(cells))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return fixed.withColumn("cell", cell).groupBy("cell").applyInPandas(place, schema)


def packed_sequences(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences: sequence_id, n_tokens, ids (little-endian 32-bit token ids)."""
    placed = pack_pieces(token_pieces(docs, definition, capacity, keep_ids=True), capacity)
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most ``capacity`` pieces
    joined = F.aggregate(parts, F.lit(b""), lambda data, part: F.concat(data, part["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of at most 2048 tokens."""
    return pack_pieces(token_pieces(spark.read.parquet(table_path(data_dir, "documents")), vocabulary()))
