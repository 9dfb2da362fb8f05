"""Raw input tables, read with explicit schemas (never inferred).

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files).  CSV exports with a header row are read with the same schema when
``fmt="csv"``; a malformed record stops the job (:mod:`encore.sources.deliveries`
sets such records apart instead).

The song catalogue has no row number of its own, yet cleaning keeps the
*first* row per song in file order.  ``read_song_catalogue`` therefore adds two
hidden columns, ``_src_file`` and ``_src_pos``, taken from Spark's per-file
metadata: files order by path, rows by their position inside the file.  They
are computed by the scan itself, so no global sort or single-partition step is
needed to know which row came first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources.deliveries import CSV_OPTIONS

SONG_CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("release", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

PLAY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("ordinal", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("play_count", T.LongType()),
    ]
)

_HOUSE_FIELDS = [
    T.StructField("listing_id", T.LongType()),
    T.StructField("area_type", T.StringType()),
    T.StructField("availability", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("society", T.StringType()),
    T.StructField("bhk", T.DoubleType()),
    T.StructField("total_sqft", T.DoubleType()),
    T.StructField("bath", T.DoubleType()),
    T.StructField("balcony", T.DoubleType()),
]

HOUSE_TRAIN_SCHEMA = T.StructType(_HOUSE_FIELDS + [T.StructField("price", T.DoubleType())])
HOUSE_TEST_SCHEMA = T.StructType(list(_HOUSE_FIELDS))

SCHEMAS = {
    "song_catalogue": SONG_CATALOGUE_SCHEMA,
    "play_counts": PLAY_COUNTS_SCHEMA,
    "house_train": HOUSE_TRAIN_SCHEMA,
    "house_test": HOUSE_TEST_SCHEMA,
}

SRC_FILE = "_src_file"
SRC_POS = "_src_pos"


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its fixed schema."""
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS, mode="FAILFAST").csv(path)
    return reader.format(fmt).load(path)


def _file_order(df: DataFrame, fmt: str) -> tuple[Column, Column]:
    if fmt == "parquet":
        return F.col("_metadata.file_path"), F.col("_metadata.row_index")
    # Text formats have no row index: a split's start offset orders the splits
    # of one file and the monotonically increasing id orders rows inside it.
    pos = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    return F.col("_metadata.file_path"), pos


def read_song_catalogue(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Song catalogue plus its file-order columns ``_src_file`` and ``_src_pos``."""
    df = read_table(spark, data_dir, "song_catalogue", fmt)
    src_file, src_pos = _file_order(df, fmt)
    return df.select(*SONG_CATALOGUE_SCHEMA.fieldNames(), src_file.alias(SRC_FILE), src_pos.alias(SRC_POS))


def read_play_counts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "play_counts", fmt)


def read_house_train(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "house_train", fmt)


def read_house_test(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "house_test", fmt)
