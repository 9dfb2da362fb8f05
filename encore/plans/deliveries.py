"""Loading CSV deliveries of plays and songs into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir, output_path
from encore.sources.deliveries import BAD_RECORD, read_delivery
from encore.sources.sinks import read_back, write_table
from encore.sources.tables import PLAY_COUNTS_SCHEMA, SONG_CATALOGUE_SCHEMA


def import_deliveries(
    spark: SparkSession, plays_path: str, songs_path: str, out_dir: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Load both CSV deliveries and return every play record, malformed ones with their text in ``bad_record``.

    Writes three tables: ``plays`` and ``songs`` with the sound records as
    delivered (nothing is trimmed or deduplicated yet), and ``bad_records``
    (delivery, bad_record) for whoever has to ask for a new delivery.
    """
    ensure_checkpoint_dir(spark)
    paths = {name: output_path(spark, out_dir, f"deliveries/{name}") for name in ("plays", "songs", "bad_records")}
    sources = {"plays": (plays_path, PLAY_COUNTS_SCHEMA), "songs": (songs_path, SONG_CATALOGUE_SCHEMA)}
    bad = []
    for name, (path, schema) in sources.items():
        records = read_delivery(spark, path, schema, multi_line).checkpoint()  # parsed once, used twice
        write_table(records.where(F.col(BAD_RECORD).isNull()).drop(BAD_RECORD), paths[name])
        bad.append(records.where(F.col(BAD_RECORD).isNotNull()).select(F.lit(name).alias("delivery"), BAD_RECORD))
    write_table(bad[0].union(bad[1]), paths["bad_records"])
    refused = read_back(spark, paths["bad_records"]).where("delivery = 'plays'").select(BAD_RECORD)
    return read_back(spark, paths["plays"]).unionByName(refused, allowMissingColumns=True)
