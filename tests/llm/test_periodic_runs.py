"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

import pytest

from encore.llm.periodic_runs import RunRule, periodic_runs, text_runs


def plain_runs(words, rule=RunRule()):
    """Every stretch that agrees with itself shifted by a period, unless a smaller period explains it."""
    found = []
    for q in range(1, len(words) // rule.min_exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i : j + q]
            smaller = any(part[r:] == part[:-r] for r in range(1, q))
            if j > i and len(part) >= max(rule.min_length, rule.min_exponent * q) and not smaller:
                found.append((i, len(part), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = [rng.choice(b"abcd"[: rng.choice([1, 2, 4])].decode()) for _ in range(rng.randrange(50))]
    for _ in range(rng.randrange(4)):
        at, size, times = rng.randrange(len(words) + 1), rng.randrange(1, 7), rng.randrange(2, 9)
        words[at:at] = (words[at : at + size] * times)[: size * times - rng.randrange(size)]
    return words


@pytest.mark.parametrize("rule", [RunRule(), RunRule(3, 3), RunRule(20, 5)])
def test_runs_match_a_plain_search(rule):
    rng = random.Random(0)
    for _ in range(1500):
        words = repetitive(rng)
        assert text_runs([w.encode() for w in words], rule) == plain_runs(words, rule)


def test_long_texts_with_few_different_words():
    assert text_runs([b"a"] * 50_000) == [(0, 50_000, 1)]
    assert text_runs([b"a", b"b"] * 20_000 + [b"b"]) == [(0, 40_000, 2)]


def test_rows_keep_their_columns_and_lose_repetitions(spark):
    rng = random.Random(1)
    texts = [" ".join(repetitive(rng)) for _ in range(30)]
    texts += [None, "", " \n ", "a\x0ba\ta\ra a\na", "é é " * 8, texts[0], texts[0]]
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, start string").repartition(3)
    rows = {r["doc_id"]: r for r in periodic_runs(table, ["doc_id", "start"]).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in rows[k]["runs"]] == runs
        assert rows[k]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert rows[k]["start"] == "x"
    assert periodic_runs(table.limit(0), ["doc_id"]).count() == 0
    with pytest.raises(ValueError, match="runs"):
        periodic_runs(table.withColumnRenamed("start", "runs"), ["runs"])
