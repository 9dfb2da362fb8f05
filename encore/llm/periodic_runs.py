"""Periodic runs in texts: stretches of words that repeat with a fixed distance.

A run is a stretch of consecutive words with smallest period q, at least
``min_length`` words and ``min_exponent`` periods long, that cannot be extended
by a word on either side without breaking the period.

A run from word s on shows as two suffixes of the text, at s and s + q, that
agree in all but the run's last q words, with no equally similar suffix between
them.  So the suffixes are united in classes by falling length of their common
prefix (Kruskal's order over neighbours in the suffix array); each class keeps
its positions in order, and positions that become neighbours in a class at a
distance within the common prefix start a run.  Every text is handled on its own
in its task, in memory proportional to its length.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm.words import map_texts

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass(frozen=True)
class RunRule:
    """What counts as a run; the exponent is its length in periods and must be 3 or more."""

    min_length: int = 6
    min_exponent: int = 4

    def __post_init__(self) -> None:
        if self.min_exponent < 3:
            raise ValueError("runs of fewer than three periods are not found reliably")

    @property
    def least_common(self) -> int:
        """Fewest words that the suffixes at a run's first two periods have in common."""
        return ceil(self.min_length * (1 - 1 / self.min_exponent))


def suffix_neighbours(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Start of every suffix in sorted order, and the common words of each with the next one.

    Ranks of stretches of 1, 2, 4, ... words come from pairs of earlier ranks,
    until all suffixes differ; the same ranks then measure the common prefixes.
    """
    number = {w: k for k, w in enumerate(dict.fromkeys(words))}
    n = len(words)
    rank = np.fromiter(map(number.__getitem__, words), np.int64, n)
    levels, kinds, step = [], len(number), 1
    while kinds < n:
        levels.append(np.append(rank, -1).astype(np.int32))  # no suffix agrees with the end of the text
        pair = rank * (n + 1)
        pair[: n - step] += rank[step:] + 1
        order = np.argsort(pair)
        new = np.empty(n, bool)
        new[:1] = False
        new[1:] = np.diff(pair[order]) > 0
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        kinds, step = int(new.sum()) + 1, 2 * step
    at = np.empty(n, np.int64)
    at[rank] = np.arange(n)
    a, b = at[:-1].copy(), at[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for level in reversed(levels):
        step //= 2
        same = (level[a] == level[b]) * step
        common += same
        a += same
        b += same
    return at, common


def _united(classes: list[list[int]]) -> Iterator[tuple[int, int]]:
    """Unite classes of ordered positions in the largest one; yields the pairs that become neighbours."""
    base = max(classes, key=len)
    rest = [(p, k) for k, c in enumerate(classes) if c is not base for p in c]
    if len(classes) > 2:
        rest.sort()
    # positions of the other classes that fall in the same gap of the largest one
    for gap, members in groupby(rest, lambda x: bisect(base, x[0])):
        inside = list(members)
        if gap:
            yield base[gap - 1], inside[0][0]
        yield from ((a, b) for (a, j), (b, k) in pairwise(inside) if j != k)
        if gap < len(base):
            yield inside[-1][0], base[gap]
    if len(rest) < 16:  # else sorting the whole class is quicker
        for p, _ in rest:
            insort(base, p)
    else:
        base.extend(p for p, _ in rest)
        base.sort()


def text_runs(words: Sequence[bytes], rule: RunRule = RunRule()) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, period), by start and then period."""
    at, common = suffix_neighbours(words)
    edges = np.flatnonzero(common >= rule.least_common)
    edges = edges[np.argsort(-common[edges], kind="stable")].tolist()
    # A class is a stretch of the suffix array, known at both of its ends.
    ends: dict[int, tuple[int, int, list[int]]] = {}
    runs = []
    for level, group in groupby(edges, common.__getitem__):
        level = int(level)
        chains: list[list[tuple[int, int, list[int]]]] = []
        for k in group:
            left = ends.get(k) or (k, k, [int(at[k])])
            right = ends.get(k + 1) or (k + 1, k + 1, [int(at[k + 1])])
            if chains and chains[-1][-1][1] == k:
                chains[-1].append(right)
            else:
                chains.append([left, right])
        for chain in chains:
            classes = [c[2] for c in chain]
            largest = max(classes, key=len)
            for a, b in list(_united(classes)):
                period = b - a
                length = level + period
                whole = period <= level and length >= max(rule.min_length, rule.min_exponent * period)
                if whole and (a == 0 or words[a - 1] != words[b - 1]):
                    runs.append((a, length, period))
            first, last = chain[0][0], chain[-1][1]
            ends[first] = ends[last] = (first, last, largest)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def kept_words(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the repetitions: of each run only the first period stays."""
    if not runs:
        return words
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:]


def periodic_runs(docs: DataFrame, keep: list[str], rule: RunRule = RunRule()) -> DataFrame:
    """``keep`` columns of ``docs`` with ``runs`` and ``collapsed`` for each text.

    ``runs`` is an array of (start, length, period) in words, by start and then
    period.  ``collapsed`` is the text with one space between words, of each run
    only its first period.  A null, empty or blank text has no runs and an empty
    ``collapsed``; repeated rows each get their own result; an empty table stays
    empty.  Other columns than ``keep`` and ``text`` are not looked at; a kept
    column may not be called ``runs`` or ``collapsed``.
    """
    if clash := {"runs", "collapsed"} & set(keep):
        raise ValueError(f"columns to keep have the names of results: {sorted(clash)}")

    def rows(texts: Iterable[bytes]) -> dict[str, pa.Array]:
        found, collapsed = [], []
        for text in texts:
            words = text.split()  # bytes are split at ASCII white space only
            runs = text_runs(words, rule)
            found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
            collapsed.append(b" ".join(kept_words(words, runs)).decode())
        return {"runs": pa.array(found, pa.list_(RUN)), "collapsed": pa.array(collapsed, pa.string())}

    return map_texts(docs, keep, "runs array<struct<start: long, length: long, period: long>>, collapsed string", rows)
