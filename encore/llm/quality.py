"""Quality filtering by weakly supervised rules.

Each rule looks at one measure of a text and votes: bad, good or nothing.  No
rule has to be right.  Expectation-maximisation over the counts of all vote
patterns estimates how often each rule votes which way on good and on bad
documents, and so the probability that a document with a given pattern is good;
that probability decides, not the single rules.  There are at most 3 ** rules
patterns, so the fit works on a table of fixed size whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import distinct, map_texts, windows, word_hashes
from encore.session import ensure_checkpoint_dir
from encore.sources.tables import table_path

REPEAT_WORDS = 8
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long, n_upper long, n_lower long, n_exclaimed long, n_marks long, n_top long"
)

_SYMBOLS = b"#*$%&|<>"
_CONTINUED = bytes(range(0x80, 0xC0))  # UTF-8 bytes after the first of a character
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_MARKS = bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])  # ASCII punctuation

#: Each rule: a measure, the value from which on it votes bad, and the value up to which it votes good.
RULES: dict[str, tuple[str, float, float]] = {
    "short": ("-n_words", -20, -60),
    "repeated_windows": ("n_repeat_words / greatest(n_words, 1)", 0.3, 0.1),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.3, 0.1),
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.5, 0.1),
    "capitals": ("n_upper / greatest(n_upper + n_lower, 1)", 0.5, 0.15),
    "exclamations": ("n_exclaimed / greatest(n_words, 1)", 0.5, 0.1),
    "punctuation": ("n_marks / greatest(word_chars, 1)", 0.2, 0.08),
    "long_words": ("word_chars / greatest(n_words, 1)", 14, 9),
    "one_word": ("n_top / greatest(n_words, 1)", 0.3, 0.15),
}


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_words(words: np.ndarray, n: int = REPEAT_WORDS) -> int:
    """Words inside ``n``-word windows that occur twice or more."""
    keys = windows(words, n)
    if len(distinct(keys)) == len(keys):
        return 0
    _, at, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[at] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[again] += 1
    change[again + n] -= 1  # window starts are distinct
    return int((np.cumsum(change) > 0).sum())


def _measures(texts: Iterable[bytes]) -> dict:
    rows = []
    for text in texts:
        words = word_hashes(text, lower=False)
        lines = [line for line in text.split(b"\n") if line.strip()]
        order = np.sort(words)
        runs = np.diff(np.flatnonzero(np.concatenate(([True], order[1:] != order[:-1], [True])))) if len(words) else [0]
        rows.append(
            (
                len(words),
                len(text.translate(None, _CONTINUED + b" \t\n\v\f\r")),
                _count(text, _SYMBOLS),
                len(lines) - len(set(lines)),
                repeated_words(words),
                len(lines),
                _count(text, _UPPER),
                _count(text, _LOWER),
                _count(text, b"!"),
                _count(text, _MARKS),
                int(max(runs)),
            )
        )
    names = [m.split()[0] for m in MEASURES.split(",")]
    return dict(zip(names, np.array(rows, np.int64).reshape(-1, len(names)).T.copy(), strict=True))


def measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` and the measures of the whole text; a null text measures as empty."""
    return map_texts(docs, keep, MEASURES, _measures)


def votes() -> Column:
    """The rules' votes in order: -1 bad, 1 good, 0 none."""
    return F.array(*[F.when(F.expr(m) >= bad, -1).when(F.expr(m) <= good, 1).otherwise(0) for m, bad, good in RULES.values()])


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a document with each vote pattern is good.

    A two-class mixture in which rules vote independently given the class, each
    with its own chances of a bad, a good and no vote.  Expectation-maximisation
    starts from "bad if any rule says so" and keeps every chance above a small
    prior count, so a rule that never fires is harmless.
    """
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.95)
    each = np.stack([patterns == v for v in (-1, 0, 1)])  # votes x patterns x rules
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        seen = np.einsum("cp,vpr->cvr", weight, each) + 0.1
        chance = np.log(seen / seen.sum(axis=1, keepdims=True))
        score = np.log(share)[:, None] + np.einsum("cvr,vpr->cp", chance, each)
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def judged(measures: DataFrame) -> DataFrame:
    """``measures`` with ``p_good``, the posterior probability that the document is good.

    The table is read twice: pass a checkpointed or stored one.
    """
    spark = measures.sparkSession
    voted = measures.withColumn("_votes", votes())
    found = voted.groupBy("_votes").count().orderBy("_votes").collect()  # at most 3 ** len(RULES) rows
    if not found:
        return measures.withColumn("p_good", F.lit(0.0))
    patterns = np.array([r["_votes"] for r in found])
    chances = fit_votes(patterns, np.array([r["count"] for r in found], float))
    table = spark.createDataFrame(
        [(r["_votes"], float(p)) for r, p in zip(found, chances, strict=True)], "_pattern array<int>, p_good double"
    )
    return voted.join(F.broadcast(table), F.col("_votes") == F.col("_pattern")).drop("_votes", "_pattern")


def judge_documents(docs: DataFrame, keep: list[str], least: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: ``keep`` columns, measures, base_failed, p_good and kept.

    ``base_failed`` marks texts that no vote can save: under 20 words, or more
    than 30 percent of the words in repeated windows.  Null and empty texts fail.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rated = judged(measured(docs, keep).checkpoint()).withColumn("base_failed", failed)
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return judge_documents(docs, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )
