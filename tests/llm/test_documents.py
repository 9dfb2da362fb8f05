"""Training-data operators on small tables with odd rows, against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import embedding_duplicates, language_id, language_model, licences, mixing, near_duplicates
from encore.llm import packing, quality, revisits, sharding
from encore.llm.components import connected_components
from encore.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: plain, copied, nearly copied, long, blank, empty and null, and one repeated row."""
    rng = np.random.default_rng(0)
    vocabulary = [f"wörd{k}" for k in range(40)] + ["The", "the", "of", "and"]
    texts = [" ".join(rng.choice(vocabulary, n)) for n in (3, 30, 60, 200, 9000)]
    near = texts[3].split(" ")
    near[100] = "other"
    texts += [texts[1], texts[1].upper(), " ".join(near), "one", "a\tb\n\na\tb", " \n ", "", None, "*** $$$", "1 2 3"]
    rows = [(k, t, ["en", "fr", None][k % 3], ["a", "b", None][k % 3], None, 0.5) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text)


def test_word_hashes_are_equal_for_equal_words():
    text = "a bb A\tcc\x0bbb \x1cx é É " + "long" * 40_000 + " a " + "w " * 50_000 + "a"
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    hashes, found = word_hashes(text.encode()).tolist(), words(lowered)
    assert len(hashes) == len(found)
    assert len(set(zip(hashes, found, strict=True))) == len(set(hashes)) == len(set(found))


def test_mix_meets_targets(docs, texts, empty):
    rows, pieces = mixing.mix_documents(docs, mixing.Mixture(block_words=16))
    size, taken, target = Counter(), Counter(), {}
    own = {r["row_id"]: r for r in rows.collect()}
    for r in own.values():
        assert r["size"] == len(words(texts[r["doc_id"]]))
        size[r["source_size"]] += r["size"]
        target[r["source_size"]] = r["target"]
    by_row = Counter()
    for p in pieces.collect():
        row = own[p["row_id"]]
        assert 0 <= p["first_word"] and p["first_word"] + p["n_words"] <= row["size"]
        by_row[p["row_id"]] += p["n_words"]
        taken[row["source_size"]] += p["n_words"]
    assert all(by_row[k] <= 2 * own[k]["size"] for k in own)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert mixing.mix_documents(empty)[1].count() == 0


def test_mixed_texts_hold_the_taken_words(docs, texts):
    how = mixing.Mixture(block_words=16)
    out = mixing.mixed_texts(docs.dropDuplicates(["doc_id"]), how)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(not Counter(words(r["text"])) - Counter(words(texts[r["doc_id"]])) for r in rows)
    total = sum(len(words(t)) for t in texts.values())
    assert abs(sum(len(words(r["text"])) for r in rows) - 1.5 * total) <= 3


def test_permutation_is_one_and_inverts():
    for n in (1, 2, 5, 64, 1000):
        at, count, key = np.arange(n), np.full(n, n), np.full(n, 7)
        moved = mixing.permuted(at, count, key)
        assert sorted(moved) == list(range(n))
        assert (mixing.permuted(moved, count, key, inverse=True) == at).all()


def test_shards_take_only_into_the_new_one(docs, texts, empty):
    placed = sharding.shard_records(docs, [1.0, 2.0, 1.0]).withColumn(
        "grown", sharding.rendezvous_shard("doc_id", [1.0, 2.0, 1.0, 1.0])
    )
    slots = {}
    for r in placed.collect():
        assert r["grown"] in (r["shard"], 3)
        assert r["size"] == len(texts[r["doc_id"]].encode()) + 1
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_records(empty, [1.0]).count() == 0


def test_shard_shares_follow_weights(spark):
    shares = spark.range(20_000).groupBy(sharding.rendezvous_shard("id", [1.0, 3.0]).alias("s")).count().collect()
    assert {r["s"]: r["count"] / 20_000 for r in shares}[1] == pytest.approx(0.75, abs=0.02)


def test_packing_round_trip(docs, texts, empty):
    definition = packing.vocabulary()
    rows = packing.pack_pieces(packing.token_pieces(docs, definition, 64, keep_ids=True), 64).collect()
    tokenizer = Tokenizer.from_str(definition)
    want, got, bins = Counter(), {}, {}
    for r in docs.collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        want.update((r["doc_id"], k, tuple(ids[k : k + 64])) for k in range(0, len(ids), 64))
    for r in rows:
        ids = tuple(np.frombuffer(r["ids"], "<u4").tolist())
        assert crc32(r["ids"]) == r["ids_crc32"] and len(ids) == r["length"]
        got[(r["doc_id"], r["start"], ids)] = got.get((r["doc_id"], r["start"], ids), 0) + 1
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert got == dict(want)
    for parts in bins.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(bins) <= 1.05 * sum(r["length"] for r in rows) / 64 + 1
    assert packing.pack_pieces(packing.token_pieces(empty, definition)).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    how = near_duplicates.NearDuplicates(shingle=3, percent=85, bands=36, rows=7, block_rows=3)
    sets = {}
    for k, t in texts.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[k] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicates(docs, how).collect()
    assert len(rows) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {k: (len(sets[k]), group[k]) for k in sets}
    assert near_duplicates.near_duplicates(empty, how).count() == 0


def test_texts_that_share_a_doc_id_keep_all_their_links(spark):
    a, b = (" ".join(f"{letter}{k}" for k in range(60)) for letter in "ab")
    rows = [(1, a), (1, b), (1, b), (1, None), (2, a + " end"), (3, b + " end"), (4, "something else"), (4, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1, 1)] * 4 + [(2, 1), (3, 1)] + [(4, 4)] * 2


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(k, k + 1) for k in range(1, 20)] + [(100, k) for k in range(101, 140)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in found} == {**{k: 1 for k in range(2, 21)}, **{k: 100 for k in range(101, 140)}}


def test_quality_measures_and_base_rule(docs, texts, empty):
    for r in quality.judge_documents(docs, ["doc_id"]).collect():
        w = words(texts[r["doc_id"]])
        runs = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {k + j for k in range(len(w) - 7) if runs[tuple(w[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in texts[r["doc_id"]].split("\n") if words(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["base_failed"] == (len(w) < 20 or 100 * len(again) > 30 * len(w))
        assert not (r["base_failed"] and r["kept"])
    assert quality.judge_documents(empty, ["doc_id"]).count() == 0


def test_votes_are_weighed_by_how_reliable_each_rule_is():
    """Made-up votes of six rules, two of them no better than chance."""
    rng = np.random.default_rng(3)
    good = rng.random(20_000) < 0.7
    right = rng.random((len(good), 6)) < np.array([0.95, 0.9, 0.85, 0.8, 0.5, 0.5])
    votes = np.where(right == good[:, None], 1, -1) * (rng.random(right.shape) < 0.8)
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    verdict = quality.fit_votes(patterns, counts.astype(float))[at.ravel()] >= 0.5
    assert (verdict == good).mean() > max(0.93, ((votes.sum(axis=1) > 0) == good).mean() + 0.02)


def test_good_documents_are_kept_and_bad_ones_rejected(spark, sf001):
    marked = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = quality.judge_documents(marked, ["doc_id"]).where("not base_failed").select("kept", "p_good").collect()
    kept = [r["kept"] for r in rows]
    assert 0.5 < sum(kept) / len(kept) < 1
    assert all(r["kept"] == (r["p_good"] >= 0.5) for r in rows)


def test_language_model_counts(docs, texts, empty):
    train = ~language_id.held_out(folds=7, fold=2)
    rows = language_model.score_texts(docs, train).collect()
    tokens = {k: [*words(re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for k, t in texts.items()}
    count = Counter(t for r in docs.collect() if crc32(str(r["doc_id"]).encode()) % 7 != 2 for t in tokens[r["doc_id"]])
    total, kinds = sum(count.values()), len(count)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(count[t] > 0 for t in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[t] + 1) / (total + kinds + 1)) for t in own))
        assert r["score"] < 0
    assert language_model.score_texts(empty, train).count() == 0


@pytest.mark.parametrize("block_tokens,range_bits", [(1 << 20, 8), (40, 8), (40, 1)])
def test_language_model_scores_match_plain_loops(docs, texts, monkeypatch, block_tokens, range_bits):
    """Small blocks and few ranges make teams of teams; the scores stay the same."""
    weights = np.array([[0.5, 0.3, 0.2], [0.2, 0.5, 0.3]] * (language_model.BUCKETS // 2))
    monkeypatch.setattr(language_model, "learn_weights", lambda *_: weights)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(language_model, "RANGE_BITS", range_bits)
    tokens = {k: [*words(re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for k, t in texts.items()}
    learned = [tokens[r["doc_id"]] for r in docs.collect() if crc32(str(r["doc_id"]).encode()) % 7 != 2]
    count = Counter(t for own in learned for t in own)
    pairs = Counter(pair for own in learned for pair in zip([None, *own], own))
    total = sum(count.values())
    for r in language_model.score_texts(docs, ~language_id.held_out(folds=7, fold=2)).collect():
        own, expected = tokens[r["doc_id"]], 0.0
        for before, word in zip([None, *own], own):
            mix = weights[count[before].bit_length()]
            follows = pairs[before, word] / max(count[before], 1)
            expected += math.log10(mix @ [follows, count[word] / total, 1 / (len(count) + 1)])
        assert r["score"] == pytest.approx(expected)


def test_languages_of_held_out_documents(spark, sf001, docs, empty):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    network = language_id.fit_language_id(table.where(~language_id.held_out()))
    marked = table.where(language_id.held_out())
    found = language_id.identify_languages(marked, network, ["lang"]).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)
    odd = {r["doc_id"]: r for r in language_id.identify_languages(docs, network, ["doc_id"]).collect()}
    assert [odd[k]["lang_pred"] for k in (10, 11, 12, 13, 14)] == ["und"] * 5
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    assert language_id.fit_language_id(empty) is None


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((30, 16))
    vectors = np.concatenate([base, base + 0.05 * rng.standard_normal((30, 16)), base[:5] * 1.0])
    rows = [(k, v.tolist(), k % 30 % 2) for k, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, [None] * 16, 0), (104, vectors[0].tolist(), None), (105, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(vectors)]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    how = embedding_duplicates.NearVectors(block_rows=4)
    found = {r["vec_id"]: r for r in embedding_duplicates.near_vectors(table, how).collect()}
    assert [found[k]["n_links"] for k in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    assert [found[k]["component_id"] for k in range(len(vectors))] == [k % 30 for k in range(len(vectors))]
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(100, 106))


def test_embedding_codes_grow_with_the_table():
    """Four times the vectors give about five times the chance meetings, and pairs at the threshold still meet."""
    how = embedding_duplicates.NearVectors()
    meetings = {n: bands * n * n / 2**bits for n in (8_000, 32_000, 128_000, 512_000) for bands, bits in [how.code_size(n)]}
    assert all(meetings[4 * n] < 5.5 * meetings[n] for n in list(meetings)[:-1])
    rng = np.random.default_rng(4)
    one, other = rng.standard_normal((2, 4000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.98 * one + (1 - 0.98**2) ** 0.5 * other
    for miss, least in ((0.1, 0.88), (how.miss, 1.0)):
        bands, bits = embedding_duplicates.NearVectors(miss=miss).code_size(32_000)
        codes = [embedding_duplicates.band_codes(x, bands, bits, how.seed) for x in (one, near)]
        assert (codes[0] == codes[1]).any(axis=1).mean() >= least


def test_licences_in_other_dress(spark, empty):
    text = (licences.Path(licences.__file__).with_name("licence_texts") / "MIT.txt").read_text()
    dressed = text.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2020 SOMEONE").replace(". ", ".\n * ")
    rows = [(1, text), (2, dressed), (3, text + " more"), (4, None), (5, "Intro.\nReleased under the MIT Licence.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.scan_licences(table, licences.known_licences(spark)).collect()
    assert {(r["doc_id"], r["line"]): r["license_id"] for r in found} == {
        (1, 0): "MIT", (2, 0): "MIT", (3, 0): None, (4, 0): None, (5, 0): None, (5, 2): "MIT"
    }
    assert licences.scan_licences(empty, licences.known_licences(spark)).count() == 0


def test_every_known_notice_is_found(spark):
    notices = [
        (name, form.format(article + title))
        for name, titles in licences.NAMES.items()
        for title in titles
        for form in licences.FORMS
        for article in ("", "the ")
    ]
    table = spark.createDataFrame([(k, f"Intro.\n{notice}.\nMore.") for k, (_, notice) in enumerate(notices)], "doc_id long, text string")
    found = licences.scan_licences(table, licences.known_licences(spark)).where("line > 0").collect()
    assert sorted((r["doc_id"], r["line"], r["license_id"]) for r in found) == [(k, 2, name) for k, (name, _) in enumerate(notices)]


def test_long_licence_texts_are_found_whole_and_without_appendix(spark):
    folder = licences.Path(licences.__file__).with_name("licence_texts")
    names = sorted({*licences.NAMES, "CC0-1.0"} - {"CC-BY-4.0", "CC-BY-NC-4.0"})
    texts = {name: (folder / f"{name}.txt").read_text() for name in names}
    cut = {name: text[: text.index("END OF TERMS") + 27] for name, text in texts.items() if "END OF TERMS" in text}
    assert sorted(cut) == ["Apache-2.0", "GPL-2.0", "GPL-3.0"]
    rows = [(name, text.replace("\n", "\r\n")) for name, text in [*texts.items(), *cut.items()]]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string"), licences.known_licences(spark))
    whole = found.where("line = 0").collect()
    assert len(whole) == len(rows) and all(r["license_id"] == r["doc_id"] for r in whole)


def test_licences_with_joined_lines(spark):
    """Holders and years are made up; titles may be missing."""
    rows = []
    for path in sorted(licences.Path(licences.__file__).with_name("licence_texts").glob("*.txt")):
        text = path.read_text().strip().replace("<year>", "2021").replace("<copyright holders>", "Jo Doe and others")
        rows += [(path.stem, " ".join(part.split())) for part in (text, text.split("\n", 1)[1])]
    rows.append(("other", "Copyright 2021 Jo Doe" + " and more" * 50_000 + ", with permission to use it."))
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string"), licences.known_licences(spark))
    assert [(r["doc_id"], r["license_id"]) for r in found.where("line = 0").collect() if r["doc_id"] != r["license_id"]] == [("other", None)]


def test_revisits_take_the_latest_earlier_response(spark):
    field = "array<struct<name:string,value:string>>"
    a, b = [("ETag", '"a"'), ("Date", "1")], [("etag", 'W/"a"'), ("Date", "2"), ("X-Other", "no")]
    rows = [
        (1, "http://www.x.org/p/", 1, 200, a), (2, "https://X.org:443/p#f", 2, 304, b), (3, "http://x.org/p", 2, 200, b),
        (4, "http://x.org/p", 3, 304, [("ETag", '"c"')]), (5, "http://x.org/q", 3, 304, a), (6, None, 3, 304, None),
        (7, "http://x.org/p", 4, 304, None), (8, "http://x.org/p", 5, 404, a),
    ]
    table = spark.createDataFrame(rows, f"record_id long, url string, time long, status int, headers {field}")
    found = {r["record_id"]: r for r in revisits.resolve_revisits(table).collect()}
    assert {k: (r["response_id"], r["outcome"]) for k, r in found.items()} == {
        2: (1, "resolved"), 4: (3, "changed"), 5: (None, "missing"), 6: (None, "missing"), 7: (3, "unchecked")
    }
    assert [tuple(h) for h in found[2]["headers"]] == [("etag", 'W/"a"'), ("Date", "2")]
    assert revisits.resolve_revisits(table.where(F.lit(False))).count() == 0
