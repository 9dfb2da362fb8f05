"""Readers with fixed schemas and writers for the result tables."""

from encore.sources.tables import (
    HOUSE_TEST_SCHEMA,
    HOUSE_TRAIN_SCHEMA,
    PLAY_COUNTS_SCHEMA,
    SONG_CATALOGUE_SCHEMA,
    read_house_test,
    read_house_train,
    read_play_counts,
    read_song_catalogue,
    read_table,
    table_path,
)
from encore.sources.sinks import read_back, write_table

__all__ = [
    "HOUSE_TEST_SCHEMA",
    "HOUSE_TRAIN_SCHEMA",
    "PLAY_COUNTS_SCHEMA",
    "SONG_CATALOGUE_SCHEMA",
    "read_back",
    "read_house_test",
    "read_house_train",
    "read_play_counts",
    "read_song_catalogue",
    "read_table",
    "table_path",
    "write_table",
]
