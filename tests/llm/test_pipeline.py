"""Stages of the corpus pipeline on repeated, unnamed and foreign documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm.stored import stored

SCHEMA = "doc_id long, text string, kept string"


def prose(seed):
    """Made-up text of 80 different words."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(80))


def test_quality_judges_each_row_by_its_own_text(spark):
    good = [(None, prose(1), "x"), (7, prose(2), "y"), (8, prose(3), None), (8, prose(3), None)]
    bad = [(None, "too short", "x"), (7, "too short", "y"), (9, None, "z")]
    docs = stored(spark.createDataFrame(good + bad, SCHEMA).repartition(3))
    out = corpus_pipeline.good_quality(spark, docs, "")
    assert out.columns == docs.columns
    assert Counter(map(tuple, out.collect())) == Counter(good)


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = map(prose, range(4))
    rows = [(5, a, "x"), (5, a, "x"), (None, b, "x"), (None, b, "x"), (3, c, "x"), (6, c + " more", "x"), (6, d, "x"), (None, c, "x")]
    docs = stored(spark.createDataFrame(rows, SCHEMA).repartition(3))
    out = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert out.columns == docs.columns
    assert Counter(map(tuple, out.collect())) == Counter([(5, a, "x"), (None, b, "x"), (3, c, "x"), (6, d, "x")])
    assert corpus_pipeline.one_of_each_group(spark, stored(docs.where(F.lit(False))), "").count() == 0


def test_texts_in_an_unlabelled_language_go_and_short_known_ones_stay(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").where(r"text rlike '\\p{L}'")
    foreign = F.col("lang") == "es"
    short = table.where(~foreign & (F.col("doc_id") % 4 == 0)).select(
        (-F.col("doc_id") - 1).alias("doc_id"), F.substring_index("text", " ", 8).alias("text"), F.lit(None).cast("string").alias("lang")
    )
    own = table.select("doc_id", "text", F.when(~foreign, F.col("lang")).alias("lang"))
    docs = stored(own.unionByName(short.where(r"text rlike '\\p{L}'")).withColumns({"score": F.lit(1), "lang_pred": F.lit("x")}))
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    strange = {r["doc_id"] for r in table.where(foreign).collect()}
    known = {r["doc_id"] for r in docs.select("doc_id").collect()} - strange
    brief = {k for k in known if k < 0}
    assert len(strange & kept) <= 0.05 * len(strange)
    assert len(brief - kept) <= 0.01 * len(brief)
    assert len(known - kept) <= 0.01 * len(known)
