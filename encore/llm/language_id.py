"""Language identification by a byte-level convolutional network.

Filters two, three and four bytes wide slide over fixed-length windows of UTF-8
text; the strongest response of each filter in a window feeds a softmax over the
languages.  The network is trained in numpy on a bounded sample of labelled
documents and applied to every window of every text; a text's probabilities are
the means over its windows, weighted by their letters.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from encore.functions.ranking import top_n_per_group
from encore.llm.words import map_texts
from encore.sources.tables import table_path

UNDETERMINED = "und"
WINDOW = 256
WIDEST = 4
STEP = WINDOW - WIDEST + 1

# A-Z to lower case, every other ASCII character but a-z to a blank, bytes of other scripts as they are
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass(frozen=True)
class Training:
    """docs_per_language bounds the labelled sample; filters are per width (2, 3 and 4 bytes)."""

    docs_per_language: int = 500
    windows_per_doc: int = 3
    filters: int = 12
    epochs: int = 12
    batch: int = 64
    rate: float = 0.01
    seed: int = 2


@dataclass(frozen=True)
class Network:
    """languages; filters (WIDEST x 256 x n): response to a byte at each place; weights and bias of the softmax."""

    languages: list[str]
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def text_windows(text: bytes) -> np.ndarray:
    """All windows of a text, each overlapping the last by one filter, the end padded with blanks."""
    data = np.frombuffer(text.translate(_FOLD), np.uint8)
    count = max(1, -(-(len(data) - WIDEST + 1) // STEP))
    padded = np.full(count * STEP + WIDEST - 1, 32, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], how: Training = Training()) -> Network:
    """Fit a network by Adam on cross-entropy; the classes are the labels that occur."""
    rng = np.random.default_rng(how.seed)
    languages = sorted(set(labels))
    windows, target = [], []
    for text, label in zip(texts, labels, strict=True):
        own = text_windows(text)
        own = own[rng.permutation(len(own))[: how.windows_per_doc]]
        windows.append(own)
        target += [languages.index(label)] * len(own)
    x, y = np.concatenate(windows), np.array(target)
    n = 3 * how.filters
    width = np.repeat([2, 3, 4], how.filters)
    used = (np.arange(WIDEST)[:, None, None] < width).astype(np.float32)
    params = [
        (rng.standard_normal((WIDEST, 256, n)) * 0.1).astype(np.float32) * used,
        (rng.standard_normal((n, len(languages))) * 0.1).astype(np.float32),
        np.zeros(len(languages), np.float32),
    ]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(how.epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), how.batch):
            rows = order[start : start + how.batch]
            part = x[rows]
            filters, weights, bias = params
            response = sum(filters[k][part[:, k : STEP + k]] for k in range(WIDEST))
            at = response.argmax(axis=1)
            hidden = np.take_along_axis(response, at[:, None, :], axis=1)[:, 0]
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ weights.T
            slope = np.zeros_like(filters)
            for k in range(WIDEST):
                np.add.at(slope[k], (np.take_along_axis(part, at + k, axis=1), np.arange(n)), back)
            step += 1
            for p, g, m, v in zip(params, (slope * used, hidden.T @ error, error.sum(axis=0)), mean, square, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= how.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(languages, *params)


class Classifier:
    """A network with the responses of byte pairs worked out beforehand."""

    def __init__(self, network: Network):
        one = network.filters
        self.network = network
        self.head = (one[0][:, None] + one[1][None]).reshape(1 << 16, -1)
        self.tail = (one[2][:, None] + one[3][None]).reshape(1 << 16, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.network.languages)))
        for start in range(0, len(windows), 32):
            part = windows[start : start + 32].astype(np.int64)
            pairs = part[:, :-1] * 256 + part[:, 1:]
            response = self.head.take(pairs[:, :STEP], axis=0)
            response += self.tail.take(pairs[:, 2:], axis=0)
            out[start : start + 32] = _softmax(response.max(axis=1) @ self.network.weights + self.network.bias)
        return out

    def predict(self, texts: Iterable[bytes]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text."""
        windows = [text_windows(t) for t in texts]
        if not windows:
            return [], np.empty(0)
        every = np.concatenate(windows)
        starts = np.cumsum([0, *map(len, windows[:-1])])
        letters = (every != 32).sum(axis=1, keepdims=True) + 1e-9
        summed = np.add.reduceat(self.probabilities(every) * letters, starts) / np.add.reduceat(letters, starts)
        best = summed.argmax(axis=1)
        return [self.network.languages[k] for k in best], np.clip(summed[np.arange(len(best)), best], 0, 1)


@dataclass(frozen=True)
class ByteGroups:
    """Groups of three bytes that texts of a language hold, sorted, and the share of others from which a text is foreign."""

    known: np.ndarray
    bound: float


def byte_groups(text: bytes) -> np.ndarray:
    """All groups of three bytes around a letter, as numbers."""
    data = np.frombuffer(b" " + text.translate(_FOLD) + b" ", np.uint8).astype(np.int32)
    return ((data[:-2] << 16) + (data[1:-1] << 8) + data[2:])[data[1:-1] != 32]


def _share(count: int, groups: np.ndarray) -> float:
    return count / (len(groups) + 20)  # short texts get the benefit of the doubt


def learn_byte_groups(texts: Iterable[bytes]) -> ByteGroups:
    """What texts of one language have in common.

    Each text is compared with all others; twice the share of new groups that 99
    percent of them stay under is the bound, so few or varied texts make it loose.
    """
    each = [byte_groups(t) for t in sorted(set(texts))]
    known, times = np.unique(np.concatenate([np.unique(g) for g in each]), return_counts=True)
    own = known[times == 1]
    shares = [_share(np.isin(g, own).sum(), g) for g in each]
    return ByteGroups(known, max(0.1, 2 * float(np.quantile(shares, 0.99))))


class ForeignTexts:
    """Tells texts that hold too many byte groups unknown to their supposed language."""

    def __init__(self, languages: dict[str, ByteGroups]):
        self.languages = languages
        self.bits: dict[str, np.ndarray] = {}

    def __call__(self, text: bytes, language: str) -> bool:
        if language not in self.bits:
            table = np.zeros(1 << 24, bool)
            table[self.languages[language].known] = True
            self.bits[language] = np.packbits(table, bitorder="little")
        groups = byte_groups(text)
        found = (self.bits[language][groups >> 3] >> (groups & 7).astype(np.uint8)) & 1
        return bool(_share(len(groups) - int(found.sum()), groups) > self.languages[language].bound)


def labelled_sample(docs: DataFrame, how: Training = Training()) -> list[Row]:
    """Labelled documents (lang, text, order) to learn from.

    At most ``docs_per_language`` documents of each language are used, those
    with the smallest hashes of doc_id.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # the smallest hashes lie below this share of the hash range, so few rows are left to rank
    share = F.least(F.lit(1.0), 4 * how.docs_per_language / F.count("*"))
    shares = labelled.groupBy(F.col("lang").alias("_lang")).agg(share.alias("_share"))
    place = F.col("order") / float(1 << 64) + 0.5
    near = (
        labelled.select("lang", "text", F.xxhash64("doc_id").alias("order"))
        .join(F.broadcast(shares), F.col("lang") == F.col("_lang"))
        .where((place <= F.col("_share")) & F.col("text").rlike(r"\p{L}"))
        .select("lang", "text", "order")
    )
    rows = top_n_per_group(near, how.docs_per_language, ["lang"], ["order"]).collect()
    return sorted(rows, key=lambda r: (r["lang"], r["order"], r["text"]))


def fit_language_id(docs: DataFrame, how: Training = Training(), sample: list[Row] | None = None) -> Network | None:
    """A network fitted to a sample of ``docs`` (doc_id, text, lang), or None if no document has both text and label."""
    rows = labelled_sample(docs, how) if sample is None else sample
    return train([r["text"].encode() for r in rows], [r["lang"] for r in rows], how) if rows else None


def fit_byte_groups(sample: list[Row]) -> dict[str, ByteGroups]:
    """Byte groups of each labelled language in a ``labelled_sample``."""
    texts: dict[str, list[bytes]] = {}
    for row in sample:
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    return {language: learn_byte_groups(own) for language, own in texts.items()}


def identify_languages(
    docs: DataFrame,
    network: Network | None,
    keep: list[str],
    groups: dict[str, ByteGroups] | None = None,
    names: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """``keep`` columns of ``docs``, lang_pred and score (its probability), or what ``names`` calls them.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no network.  With ``groups``, so is a text that is in
    none of the languages.  Texts of any length are judged whole, repeated rows
    each for themselves; an empty table stays empty.
    """
    if clash := set(names) & set(keep):
        raise ValueError(f"columns to keep have the names of results: {sorted(clash)}")
    if network is None:
        return docs.select(*keep, F.lit(UNDETERMINED).alias(names[0]), F.lit(0.0).alias(names[1]))
    ready: list[Classifier] = []
    foreign = ForeignTexts(groups) if groups else None

    def rows(texts: Iterable[bytes]) -> dict:
        if not ready:
            ready.append(Classifier(network))
        languages, scores = ready[0].predict(texts)
        if foreign:
            for k, text in enumerate(texts):
                if foreign(text, languages[k]):
                    languages[k], scores[k] = UNDETERMINED, 0.0
        return {"_guess": languages, "_guess_score": scores}

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_lettered")
    found = map_texts(docs.select("*", lettered), [*keep, "_lettered"], "_guess string, _guess_score double", rows)
    return found.select(
        *keep,
        F.when(F.col("_lettered"), F.col("_guess")).otherwise(UNDETERMINED).alias(names[0]),
        F.when(F.col("_lettered"), F.col("_guess_score")).otherwise(0.0).alias(names[1]),
    )


def held_out(doc_id: str | Column = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept from training: one fold of its id's CRC-32."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    network = fit_language_id(docs.where(~held_out()))
    marked = docs.select("doc_id", "text", held_out().alias("held_out"))
    return identify_languages(marked, network, ["doc_id", "held_out"])
