"""Listening jobs against their reference SQL on the small and the odd tables."""

from __future__ import annotations

import re

import pytest

from encore.functions.text import blank_missing
from encore.operators import clean
from encore.plans import listening
from tests.compare import assert_same_rows, sql_rows

CHECKED = [
    (listening.duplicate_pairs_guard, listening.DUPLICATE_PAIRS_SQL),
    (listening.plays_dedup_before_trim, listening.DEDUP_BEFORE_TRIM_SQL),
    (listening.listening_data_audit, listening.LISTENING_DATA_AUDIT_SQL),
    (listening.table_profile, listening.TABLE_PROFILE_SQL),
    (listening.dataset_stats, listening.DATASET_STATS_SQL),
    (listening.plays_per_song, listening.PLAYS_PER_SONG_SQL),
    (listening.play_distribution, listening.PLAY_DISTRIBUTION_SQL),
    (listening.listener_histogram, listening.LISTENER_HISTOGRAM_SQL),
    (listening.nlargest_plays, listening.NLARGEST_PLAYS_SQL),
    (listening.title_lookup, listening.TITLE_LOOKUP_SQL),
    (listening.user_history, listening.USER_HISTORY_SQL),
    (listening.interaction_matrix, listening.INTERACTION_MATRIX_SQL),
    (listening.id_ordinals, listening.ID_ORDINALS_SQL),
    (listening.top_active_listeners, listening.TOP_ACTIVE_LISTENERS_SQL),
    (listening.top_artists, listening.TOP_ARTISTS_SQL),
    (listening.top_played_songs, listening.TOP_PLAYED_SONGS_SQL),
    (listening.top_songs_by_listeners, listening.TOP_SONGS_BY_LISTENERS_SQL),
    (listening.all_top_lists, listening.ALL_TOP_LISTS_SQL),
    (listening.artist_audience_report, listening.ARTIST_AUDIENCE_SQL),
    (listening.pruned_plays, listening.PRUNED_PLAYS_SQL),
    (listening.most_played_songs, listening.MOST_PLAYED_SONGS_SQL),
    (listening.most_interacted_users, listening.MOST_INTERACTED_USERS_SQL),
    (listening.dense_block, listening.DENSE_BLOCK_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql_rows(data_dir, sql))


def test_ingest_writes_clean_tables(spark, odd_dir, tmp_path):
    cat = listening.ingest_song_catalogue(spark, odd_dir, str(tmp_path))
    assert_same_rows(cat, sql_rows(odd_dir, listening.CLEAN_CATALOGUE_SQL))
    plays = listening.ingest_play_counts(spark, odd_dir, str(tmp_path))
    assert_same_rows(plays, sql_rows(odd_dir, listening.CLEAN_PLAYS_SQL))
    first_count = plays.count()
    # running again overwrites the stored output with the same rows
    again = listening.ingest_play_counts(spark, odd_dir, str(tmp_path))
    assert again.count() == first_count


def test_tables_build_details(spark, odd_dir, tmp_path):
    details = listening.listening_tables_build(spark, odd_dir, str(tmp_path))
    assert_same_rows(details, sql_rows(odd_dir, listening.PLAYS_WITH_DETAILS_SQL))


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_top_lists_join_songs_instead_of_plays(spark, sf0001):
    assert "Join" not in _plan(listening.top_active_listeners(spark, sf0001))
    for job in (listening.top_artists, listening.top_songs_by_listeners, listening.listener_histogram):
        # plays are added up per song before they meet the catalogue
        assert re.search(r"Join \w+[^\n]*\n[\s:]*- Aggregate \[song_id", _plan(job(spark, sf0001)))


def test_audit_keeps_only_faulty_plays(spark, tmp_path):
    # made-up plays: one clean row, a pair that comes twice with different counts, and a song the catalogue lacks
    plays = [(1, "a", "s", 1), (2, "b", "s", 2), (3, "b ", "s", 3), (4, "a", "t", None)]
    spark.createDataFrame(plays, "ordinal long, user_id string, song_id string, play_count long").write.parquet(str(tmp_path / "play_counts.parquet"))
    songs = [("s", "title", "release", "artist", 2000)]
    spark.createDataFrame(songs, "song_id string, title string, release string, artist_name string, year int").write.parquet(str(tmp_path / "song_catalogue.parquet"))
    found = {(r["table_name"], r["fault"]): (r["rows"], r["total"]) for r in listening.listening_data_audit(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert {fault: n for (table, fault), n in found.items() if table == "play_counts"} == {
        "null_id": (0, 4), "null_count": (1, 4), "padded_id": (1, 4), "repeated_pair": (1, 4), "conflicting_pair": (1, 4), "unknown_song": (1, 4),
    }
    faulty = spark.read.parquet(str(tmp_path / "out" / "listening_data_audit" / "faulty_plays"))
    assert {r["ordinal"]: set(r["faults"]) for r in faulty.collect()} == {
        3: {"padded_id", "repeated_pair", "conflicting_pair"}, 4: {"null_count", "unknown_song"},
    }


def test_stats_approx_close(spark, sf0001):
    exact = listening.dataset_stats(spark, sf0001).first().asDict()
    approx = listening.dataset_stats_approx(spark, sf0001).first().asDict()
    assert approx == {name: pytest.approx(value, rel=0.05) for name, value in exact.items()}


def test_artist_sample_reproducible(spark, sf0001):
    a = listening.artist_plays_sample(spark, sf0001).collect()
    b = listening.artist_plays_sample(spark, sf0001).collect()
    assert a == b
    assert len(a) <= 5


def test_missing_values_are_shown_blank(spark):
    df = spark.createDataFrame([(1, None), (None, "x")], "`a.b` int, c string")
    assert sorted(tuple(r) for r in blank_missing(df).collect()) == [("", "x"), ("1", "")]


def test_pairs_with_equal_hashes_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(clean.F, "xxhash64", lambda *_: clean.F.lit(1))
    plays = spark.createDataFrame([("u", "s"), ("u", "t"), ("v", "s")], "user_id string, song_id string")
    clean.assert_unique_pairs(plays)
    with pytest.raises(clean.DuplicatePairsError, match="u, t"):
        clean.assert_unique_pairs(plays.union(plays.where("song_id = 't'")))
