"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir), with
``docs`` as read from Parquet files, and returns the documents that it lets
through, with the columns of ``docs``; the last one returns where each piece of a
document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.language_id import UNDETERMINED, fit_byte_groups, fit_language_id, identify_languages, labelled_sample
from encore.llm.mixing import mixed_texts
from encore.llm.near_duplicates import near_duplicates
from encore.llm.packing import pack_pieces, token_pieces, vocabulary
from encore.llm.quality import judge_documents
from encore.llm.stored import stored
from encore.sources.tables import table_path

LEAST_LANGUAGE_SCORE = 0.3


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``: a number of its own for each stored row, the same on every read."""
    files = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    numbers = docs.sparkSession.createDataFrame([(name, k) for k, name in enumerate(files)], "_name string, _file long")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_index"))
    row = F.shiftleft("_file", 40) + F.col("_index")
    return placed.join(F.broadcast(numbers), F.col("_path") == F.col("_name")).select(*docs.columns, row.alias("_row"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; missing language labels are filled in."""
    sample = labelled_sample(docs)
    network = fit_language_id(docs, sample=sample)
    found = identify_languages(docs, network, docs.columns, fit_byte_groups(sample), ("_language", "_sureness"))
    sure = (F.col("_language") != UNDETERMINED) & (F.col("_sureness") >= LEAST_LANGUAGE_SCORE)
    return found.where(sure).withColumn("lang", F.coalesce("lang", "_language")).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the weighed quality rules find good."""
    rows = _numbered(docs)
    gone = judge_documents(rows, ["_row"]).where(~F.col("kept")).select(F.col("_row").alias("_gone"))
    return rows.join(gone, F.col("_row") == F.col("_gone"), "left_anti").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    rows = _numbered(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_member"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("_unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("_hash"), "_row")
    ranked = rows.select("_row", order.alias("_order")).join(groups, F.col("_row") == F.col("_member"))
    first = ranked.groupBy("component_id").agg(F.min("_order").alias("_first")).select(F.col("_first._row").alias("_kept"))
    return rows.join(first, F.col("_row") == F.col("_kept"), "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents, some repeated or cut, so that the sources' words meet their target weights."""
    return mixed_texts(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document piece in the training sequences."""
    return pack_pieces(token_pieces(docs, vocabulary(), keep_table=False))


STAGES = [
    ("language_id", known_language),
    ("quality_rules", good_quality),
    ("near_duplicates", one_of_each_group),
    ("source_mixing", mixed_sources),
    ("sequence_packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is stored before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
