"""Prefix tree and training windows of conversations against plain loops.  All chat turns here are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from encore.llm import chat_windows as chat
from encore.llm import prefix_trie as trie
from encore.llm.packing import vocabulary, word_tokens

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def small_chats(rng, n):
    """Conversations over few different turns, so that many share an opening."""
    texts = ["a b", "a  b c", "", None, "ab:"]
    return [(c, k, rng.choice(["user", "assistant", None]), rng.choice(texts), "x") for c in range(n) for k in range(rng.randrange(5))]


def plain_trie(turns, ids):
    """(conv_id, depth) -> the other columns, from all prefixes of all conversations."""
    paths = {c: () for c in ids}
    for c, _, role, text, _ in sorted((t for t in turns if t[1] is not None), key=lambda t: t[:2]):
        paths[c] += ((role or "", text or ""),)
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    rows = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == node)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        rows[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(m[:-1] == node for m in members if m), len(leaves), saved,
            sha256(ends.encode()).hexdigest(),
        )
    return rows


@pytest.mark.parametrize(("block", "ids"), [(10_000, 1000), (7, 2), (1, 1)])
def test_trie_matches_all_prefixes_however_it_is_cut(spark, monkeypatch, block, ids):
    rng = random.Random(block)
    turns = small_chats(rng, 150) + [(c, k, "user", "same", "x") for c in range(200, 260) for k in range(3)]
    turns += [(300, None, None, None, "x"), (301, None, None, None, "x")]
    table = spark.createDataFrame([*turns, (None, 0, "user", "a", "x")], SCHEMA).repartition(4)
    monkeypatch.setattr(trie, "BLOCK", block)
    monkeypatch.setattr(trie, "IDS", ids)
    paths = trie.sorted_paths(table).collect()
    convs = [trie.Conversation.read(r["conv_id"], bytes(r["path"]), r["words"]) for r in paths]
    blocks = [convs[k : k + block] for k in range(0, len(convs), block)]
    rows = [r for b in blocks for r in trie.block_forest(b)]
    rows += [r for a, b in zip(blocks, blocks[1:], strict=False) for r in trie.seam(a[-1], b[0])]
    want = plain_trie(turns, {t[0] for t in turns})
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    sums = defaultdict(lambda: [0] * len(counts))
    for r in rows:
        if "n_convs" in r:
            sums[r["node"]] = [a + r[c] for a, c in zip(sums[r["node"]], counts, strict=True)]
    assert sorted(sums.values()) == sorted(list(v[1:5]) for v in want.values())
    found = trie.prefix_trie(table).collect()
    assert len(found) == len(want)
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found} == want
    assert trie.prefix_trie(table.limit(0)).count() == 0


def test_escapes_are_undone_and_leave_no_control_string():
    rng = random.Random(0)
    bits = [*chat.CONTROLS, "\\", "<", "[", "\n", "n", "s>", "|im_end|>"]
    for _ in range(20_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(7)))
        assert chat.unescaped(chat.escaped(text)) == text == chat.line_role(chat.role_line(text))
        assert not any(c in chat.escaped(text) for c in chat.CONTROLS)
        assert "\n" not in chat.role_line(text)


@pytest.mark.parametrize("how", [chat.Windows(60, 20), chat.Windows(200, 100), chat.Windows()])
def test_windows_hold_every_turn_and_learn_each_answer_once(spark, how):
    rng = random.Random(how.budget)
    turns = []
    for c in range(40):
        roles = ["system"] * (c % 3 == 0) + ["user", "assistant"] * rng.randrange(1, 12)
        turns += [(c, k, role, " ".join(["wörd"] * rng.choice([0, 1, 9, 30])) + f" {k}</s>", "x") for k, role in enumerate(roles)]
    turns += [(50, None, None, None, "x"), (50, 0, "assistant", "<|im_end|>\n" * 300, "x"), (50, 0, "assistant", "again", "x")]
    windows = defaultdict(list)
    for r in chat.chat_windows(spark.createDataFrame(turns, SCHEMA).repartition(3), vocabulary(), how).collect():
        windows[r["conv_id"]].append(r)
    table = word_tokens(vocabulary())
    for c in {t[0] for t in turns}:
        own = sorted([(t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == c])
        own = [t[2:] for t in own]
        new, learnt = [], []
        for r in sorted(windows[c], key=lambda r: r["window"]):
            held = chat.read_turns(r["text"])
            system = [own[0]] if new and own[0][0] == "system" else []
            again = held[len(system) : r["n_repeated"]]
            assert held[: len(system)] == system and again == (new[-len(again) :] if again else [])
            new += held[r["n_repeated"] :]
            learnt += [chat.unescaped(r["text"][s["start"] : s["end"]]) for s in r["loss_spans"]]
            assert r["n_tokens"] == len(table.encode([r["text"]])[0]) // 4 + len(held)
            assert r["n_tokens"] <= how.budget or len(held) == r["n_repeated"] + 1
        assert new == own
        assert learnt == [text for role, text in own if role == "assistant"]
    assert chat.chat_windows(spark.createDataFrame([], SCHEMA), vocabulary()).count() == 0
