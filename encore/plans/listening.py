"""Listening analytics jobs: cleaning, profiles, top lists, pruning and the report.

Every function takes ``(spark, data_dir, ...)`` and returns a DataFrame.  The
jobs that persist tables take ``out_dir`` (default: the session's output
root, see :mod:`encore.session`), write Parquet with overwrite, and return the
stored table.  Reference SQL for checking the results in another engine sits
at the bottom of the module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.ordinals import ordered_positions
from encore.functions.text import strip_blanks
from encore.operators import matrix, profile, toplists
from encore.operators.audit import CATALOGUE_FAULTS, PLAY_FAULTS, catalogue_faults, count_faults, play_faults
from encore.operators.bucketed import BY_LISTENER, BY_SONG, open_listening, store_listening
from encore.operators.clean import (
    CATALOGUE_COLUMNS,
    PLAY_COLUMNS,
    clean_catalogue,
    clean_plays,
    duplicate_pairs,
    played_songs,
    plays_dedup_before_trim as dedup_then_trim,
    plays_with_details,
)
from encore.operators.datasets import DEFAULT_N_SONGS, DEFAULT_N_USERS, load_listening, load_stored_plays, prune_plays
from encore.plans.sql_common import BLANKS, CLEAN_TABLES, PRUNED_TABLES
from encore.session import output_path
from encore.sources.sinks import read_back, stored, write_table
from encore.sources.tables import read_play_counts, read_song_catalogue

DETAIL_COLUMNS = PLAY_COLUMNS + ["title", "release", "artist_name", "year"]


# ---------------------------------------------------------------- cleaning


def ingest_song_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw catalogue, repair song ids, keep the first row per song, write it."""
    path = output_path(spark, out_dir, "ingest_song_catalogue/clean_catalogue")
    write_table(clean_catalogue(read_song_catalogue(spark, data_dir)), path)
    return read_back(spark, path).select(*CATALOGUE_COLUMNS)


def ingest_play_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw plays, repair ids, keep the smallest ordinal per pair, write them."""
    path = output_path(spark, out_dir, "ingest_play_counts/clean_plays")
    write_table(clean_plays(read_play_counts(spark, data_dir)), path)
    return read_back(spark, path).select(*PLAY_COLUMNS)


def duplicate_pairs_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs occurring in more than one raw row after id repair (empty = safe)."""
    return duplicate_pairs(read_play_counts(spark, data_dir))


def listening_data_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Faulty rows per raw table and kind of fault; writes the faulty plays with their faults for review."""
    catalogue, plays = read_song_catalogue(spark, data_dir), read_play_counts(spark, data_dir)
    path = output_path(spark, out_dir, "listening_data_audit/faulty_plays")
    write_table(play_faults(plays, catalogue).where(F.size("faults") > 0), path)
    return count_faults(read_back(spark, path), plays, "play_counts", PLAY_FAULTS).unionByName(
        count_faults(catalogue_faults(catalogue), catalogue, "song_catalogue", CATALOGUE_FAULTS)
    )


def plays_dedup_before_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original order of cleaning: dedup raw pairs, then trim song ids."""
    return dedup_then_trim(read_play_counts(spark, data_dir))


# ---------------------------------------------------------------- profiles


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and row count of every column of both raw tables."""
    songs = profile.column_profile(read_song_catalogue(spark, data_dir), "song_catalogue")
    plays = profile.column_profile(read_play_counts(spark, data_dir), "play_counts")
    return songs.unionByName(plays)


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary row of the clean tables."""
    data = load_listening(spark, data_dir)
    return profile.dataset_summary(data.plays, data.catalogue)


def dataset_stats_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Summary row with HyperLogLog++ distinct counts, for very large inputs."""
    data = load_listening(spark, data_dir)
    return profile.dataset_summary(data.plays, data.catalogue, approx=True, rsd=rsd)


def plays_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per song over all clean plays, most played first."""
    return profile.rows_per_song(load_listening(spark, data_dir).plays)


def play_distribution(
    spark: SparkSession, data_dir: str, n_songs: int = DEFAULT_N_SONGS, n_users: int = DEFAULT_N_USERS
) -> DataFrame:
    """Share of pruned rows per song, by song id descending."""
    pruned = prune_plays(load_stored_plays(spark, data_dir), n_songs, n_users)
    return profile.play_distribution(pruned)


def listener_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs per bin of 2 listeners from 0 to 50, the count clipped at 50."""
    return profile.listener_histogram(load_listening(spark, data_dir).songs)


def nlargest_plays(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n clean play rows with the largest play counts."""
    return profile.largest_plays(load_listening(spark, data_dir).plays, n)


def title_lookup(spark: SparkSession, data_dir: str, title: str = "Intro") -> DataFrame:
    """Every clean catalogue song whose title equals ``title`` exactly."""
    cat = load_listening(spark, data_dir).catalogue
    return cat.where(F.col("title") == F.lit(title))


def artist_plays_sample(
    spark: SparkSession, data_dir: str, artist: str | None = None, seed: int = 42, n: int = 5
) -> DataFrame:
    """A reproducible sample of ``n`` plays (with details) of one artist.

    Rows are ordered by md5 of the seed and their ordinal, which makes every
    subset equally likely across seeds and the same for the same seed and
    input; ``limit`` is the sampling itself.  Default artist: the one with the
    largest total play count.
    """
    data = load_listening(spark, data_dir)
    details = data.details
    if artist is None:
        top = toplists.top_artists(data.songs, 1).select("artist_name")
        chosen = details.join(F.broadcast(top), "artist_name", "left_semi")
    else:
        chosen = details.where(F.col("artist_name") == F.lit(artist))
    key = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("ordinal").cast("string")))
    return chosen.orderBy(key, "ordinal").limit(n).select(*DETAIL_COLUMNS)


def user_history(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    """Everything one listener played with song details, most played first.

    Default listener: the one with most play rows.
    """
    data = load_listening(spark, data_dir)
    details = data.details
    if user is None:
        target = F.broadcast(toplists.top_active_listeners(data.plays, 1).select("user_id"))
    else:
        target = spark.range(1).select(strip_blanks(F.lit(user)).alias("user_id"))
    mine = details.join(target, "user_id", "left_semi")
    order = [F.desc_nulls_last("play_count"), F.asc_nulls_last("song_id"), F.asc("ordinal")]
    ranked = ordered_positions(mine, order, "position", start=1)
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "song_id", "play_count", "title", "release", "artist_name", "year",
    )


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean plays as a long sparse matrix with row and column numbers."""
    return matrix.interaction_matrix(load_stored_plays(spark, data_dir))


def id_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted 0-based positions of user and song ids, the matrix numbering."""
    return matrix.id_ordinals(load_stored_plays(spark, data_dir))


# ---------------------------------------------------------------- top lists


def top_active_listeners(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return toplists.top_active_listeners(load_listening(spark, data_dir).plays, n)


def top_artists(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return toplists.top_artists(load_listening(spark, data_dir).songs, n)


def top_played_songs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return toplists.top_played_songs(load_listening(spark, data_dir).songs, n)


def top_songs_by_listeners(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return toplists.top_songs_by_listeners(load_listening(spark, data_dir).songs, n)


def all_top_lists(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    data = load_listening(spark, data_dir)
    plays = stored(data.plays)
    return toplists.all_top_lists(plays, stored(played_songs(plays, data.catalogue)), n)


def artist_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs, listeners, total and median plays of every artist, and the share of the heaviest listener."""
    data = load_listening(spark, data_dir)
    return profile.artist_audience(data.details, data.catalogue)


# ---------------------------------------------------------------- pruned plays


def pruned_plays(
    spark: SparkSession, data_dir: str, n_songs: int = DEFAULT_N_SONGS, n_users: int = DEFAULT_N_USERS
) -> DataFrame:
    """Plays of the top songs by their top listeners, with song details."""
    data = load_listening(spark, data_dir)
    pruned = prune_plays(stored(data.plays), n_songs, n_users)
    return plays_with_details(pruned, data.catalogue).select(*DETAIL_COLUMNS)


def most_played_songs(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n pruned songs with most distinct listeners."""
    pruned = prune_plays(load_stored_plays(spark, data_dir))
    return matrix.most_heard_songs(pruned, n)


def most_interacted_users(spark: SparkSession, data_dir: str, n: int = 100, n_songs: int = 100) -> DataFrame:
    """The n listeners with most rows on the 100 most widely heard pruned songs."""
    pruned = prune_plays(load_stored_plays(spark, data_dir))
    songs = matrix.most_heard_songs(pruned, n_songs).select("song_id")
    return matrix.most_engaged_users(pruned, songs, n, n_songs)


def dense_block(spark: SparkSession, data_dir: str, n_songs: int = 100, n_users: int = 100) -> DataFrame:
    """Every cell of the top users x top songs block, absent as 0."""
    pruned = prune_plays(load_stored_plays(spark, data_dir))
    return matrix.dense_block(pruned, n_songs, n_users)


# ---------------------------------------------------------------- table jobs


def listening_tables_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_songs: int = DEFAULT_N_SONGS,
    n_users: int = DEFAULT_N_USERS,
) -> DataFrame:
    """Write clean catalogue, clean plays, plays with details and pruned plays.

    Each table is written once and the next one is computed from the stored
    copy, so the raw inputs are scanned and deduplicated a single time.
    Returns the stored plays-with-details table.
    """

    def path(name: str) -> str:
        return output_path(spark, out_dir, f"listening_tables/{name}")

    write_table(clean_catalogue(read_song_catalogue(spark, data_dir)), path("clean_catalogue"))
    write_table(clean_plays(read_play_counts(spark, data_dir)), path("clean_plays"))
    catalogue = read_back(spark, path("clean_catalogue"))
    plays = read_back(spark, path("clean_plays"))
    write_table(plays_with_details(plays, catalogue), path("plays_with_details"))
    pruned = plays_with_details(prune_plays(plays, n_songs, n_users), catalogue)
    write_table(pruned, path("pruned_plays"))
    return read_back(spark, path("plays_with_details")).select(*DETAIL_COLUMNS)


def listening_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str = "listening", buckets: int = 64
) -> DataFrame:
    """Rows and plays of every song (with its title) and of every listener, from tables stored in buckets.

    Builds the bucketed tables (see :mod:`encore.operators.bucketed`), which stay
    for later queries.  Plays without a song or listener id count for the other
    side only.  Columns: kind ('song' or 'listener'), id, title, rows, play_count.
    """
    store_listening(load_listening(spark, data_dir), database, output_path(spark, out_dir, "bucketed_listening"), buckets)
    songs = profile.activity(open_listening(spark, database, BY_SONG).plays, "song_id")
    titles = open_listening(spark, database).catalogue.select("song_id", "title")
    listeners = profile.activity(open_listening(spark, database, BY_LISTENER).plays, "user_id")
    return songs.join(titles, "song_id", "left").select(
        F.lit("song").alias("kind"), F.col("song_id").alias("id"), "title", "rows", "play_count"
    ).unionByName(
        listeners.select(
            F.lit("listener").alias("kind"), F.col("user_id").alias("id"), F.lit(None).cast("string").alias("title"), "rows", "play_count"
        )
    )


def listening_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """The analytics report: summary row, distributions and the four top lists.

    Writes summary, plays_per_song, play_distribution, listener_histogram and
    top_lists tables and returns the stored top lists.
    """

    def path(name: str) -> str:
        return output_path(spark, out_dir, f"listening_report/{name}")

    write_table(clean_catalogue(read_song_catalogue(spark, data_dir)), path("clean_catalogue"))
    write_table(clean_plays(read_play_counts(spark, data_dir)), path("clean_plays"))
    catalogue = read_back(spark, path("clean_catalogue"))
    plays = read_back(spark, path("clean_plays"))
    songs = stored(played_songs(plays, catalogue))
    write_table(profile.dataset_summary(plays, catalogue), path("summary"))
    write_table(profile.rows_per_song(plays), path("plays_per_song"))
    write_table(profile.play_distribution(prune_plays(plays)), path("play_distribution"))
    write_table(profile.listener_histogram(songs), path("listener_histogram"))
    write_table(toplists.all_top_lists(plays, songs, n), path("top_lists"))
    return read_back(spark, path("top_lists")).select(*toplists.LIST_COLUMNS)


# ---------------------------------------------------------------- reference SQL

CLEAN_CATALOGUE_SQL = f"with {CLEAN_TABLES} select * from clean_catalogue"

CLEAN_PLAYS_SQL = f"with {CLEAN_TABLES} select * from clean_plays"

PLAYS_WITH_DETAILS_SQL = f"with {CLEAN_TABLES} select * from details"

LISTENING_ACTIVITY_SQL = f"""
with {CLEAN_TABLES}
select 'song' as kind, song_id as id, any_value(title) as title, count(*) as rows, cast(sum(play_count) as bigint) as play_count
from details where song_id is not null group by song_id
union all
select 'listener', user_id, null, count(*), cast(sum(play_count) as bigint)
from clean_plays where user_id is not null group by user_id"""

DUPLICATE_PAIRS_SQL = f"""
select user_id, song_id, count(*) as rows, count(distinct play_count) as counts, min(ordinal) as first_ordinal
from (select ordinal, trim(user_id, {BLANKS}) as user_id, trim(song_id, {BLANKS}) as song_id, play_count
      from play_counts) t
where user_id is not null and song_id is not null
group by user_id, song_id having count(*) > 1"""

DEDUP_BEFORE_TRIM_SQL = f"""
select ordinal, user_id, trim(song_id, {BLANKS}) as song_id, play_count from (
  select *, row_number() over (partition by user_id, song_id order by ordinal) as _rn from play_counts) t
where _rn = 1"""

TABLE_PROFILE_SQL = """
select 'song_catalogue' as table_name, column_name, position, data_type, non_null, total from (
  select unnest(['song_id','title','release','artist_name','year']) as column_name,
         unnest([1,2,3,4,5]) as position,
         unnest(['string','string','string','string','int']) as data_type,
         unnest([count(song_id), count(title), count(release), count(artist_name), count(year)]) as non_null,
         count(*) as total
  from song_catalogue)
union all
select 'play_counts', column_name, position, data_type, non_null, total from (
  select unnest(['ordinal','user_id','song_id','play_count']) as column_name,
         unnest([1,2,3,4]) as position,
         unnest(['bigint','string','string','bigint']) as data_type,
         unnest([count(ordinal), count(user_id), count(song_id), count(play_count)]) as non_null,
         count(*) as total
  from play_counts)"""

DATASET_STATS_SQL = f"""
with {CLEAN_TABLES},
p as (select count(distinct user_id) as users, count(*) as n_rows from clean_plays),
c as (select count(distinct artist_name) as artists, count(distinct song_id) as songs,
             count(distinct title) as titles, count(distinct release) as albums,
             min(case when year > 0 then year end) as oldest_year,
             max(case when year > 0 then year end) as newest_year from clean_catalogue)
select users, artists, songs, titles, albums, oldest_year, newest_year,
       case when users * songs > 0 then round(n_rows / (users * songs) * 100.0, 4) end as density
from p, c"""

PLAYS_PER_SONG_SQL = f"""
with {CLEAN_TABLES}
select row_number() over (order by count(*) desc, song_id) as position, song_id, count(*) as rows
from clean_plays where song_id is not null group by song_id"""

PLAY_DISTRIBUTION_SQL = f"""
with {CLEAN_TABLES}, {PRUNED_TABLES},
per as (select song_id, count(*) as rows from pruned group by song_id)
select row_number() over (order by song_id desc) as position, song_id, rows,
       rows / (sum(rows) over ()) * 100.0 as share,
       printf('%.1f', round(rows / (sum(rows) over ()) * 100.0, 1)) || ' %' as label
from per"""

LISTENER_HISTOGRAM_SQL = f"""
with {CLEAN_TABLES},
per as (select title, artist_name, song_id, count(user_id) as listeners from details
        where title is not null and artist_name is not null and song_id is not null
        group by title, artist_name, song_id)
select cast(floor(least(listeners, 50) / 2) * 2 as int) as bin_start, count(*) as songs
from per group by 1"""

NLARGEST_PLAYS_SQL = f"""
with {CLEAN_TABLES}
select cast(row_number() over (order by play_count desc, ordinal) as int) as rank, user_id, play_count
from clean_plays where play_count is not null
order by play_count desc, ordinal limit 10"""

TITLE_LOOKUP_SQL = f"with {CLEAN_TABLES} select * from clean_catalogue where title = 'Intro'"

USER_HISTORY_SQL = f"""
with {CLEAN_TABLES},
target as (select user_id from details where user_id is not null group by user_id
           order by count(play_count) desc, user_id limit 1)
select cast(row_number() over (order by play_count desc nulls last, song_id asc nulls last, ordinal) as int)
         as position, song_id, play_count, title, release, artist_name, year
from details where user_id in (select user_id from target)"""

INTERACTION_MATRIX_SQL = f"""
with {CLEAN_TABLES},
known as (select user_id, song_id, coalesce(play_count, 0) as play_count from clean_plays
          where user_id is not null and song_id is not null)
select user_id, song_id, play_count,
       dense_rank() over (order by user_id) - 1 as user_ordinal,
       dense_rank() over (order by song_id) - 1 as song_ordinal
from known"""

ID_ORDINALS_SQL = f"""
with {CLEAN_TABLES},
w as (select * from clean_plays where user_id is not null)
select 'user' as kind, user_id as id, row_number() over (order by user_id) - 1 as ordinal
from (select distinct user_id from w) u
union all
select 'song', song_id, row_number() over (order by song_id) - 1
from (select distinct song_id from w where song_id is not null) s"""

TOP_ACTIVE_LISTENERS_SQL = f"""
with {CLEAN_TABLES}
select cast(row_number() over (order by count(play_count) desc, user_id) as int) as rank,
       user_id, count(play_count) as play_count
from details where user_id is not null group by user_id
order by play_count desc, user_id limit 10"""

TOP_ARTISTS_SQL = f"""
with {CLEAN_TABLES}
select cast(row_number() over (order by coalesce(sum(play_count), 0) desc, artist_name) as int) as rank,
       artist_name, cast(coalesce(sum(play_count), 0) as bigint) as play_count
from details where artist_name is not null group by artist_name
order by play_count desc, artist_name limit 10"""

TOP_PLAYED_SONGS_SQL = f"""
with {CLEAN_TABLES}
select cast(row_number() over (order by coalesce(sum(play_count), 0) desc, title, artist_name) as int) as rank,
       title, artist_name, substr(title, 1, 20) as short_title,
       cast(coalesce(sum(play_count), 0) as bigint) as play_count
from details where title is not null and artist_name is not null group by title, artist_name
order by play_count desc, title, artist_name limit 10"""

TOP_SONGS_BY_LISTENERS_SQL = f"""
with {CLEAN_TABLES}
select cast(row_number() over (order by count(user_id) desc, song_id) as int) as rank,
       song_id, title, artist_name, count(user_id) as listeners
from details where title is not null and artist_name is not null and song_id is not null
group by title, artist_name, song_id
order by listeners desc, song_id limit 10"""

ALL_TOP_LISTS_SQL = f"""
with {CLEAN_TABLES},
a as (select user_id, count(play_count) as v from details where user_id is not null group by user_id),
b as (select artist_name, coalesce(sum(play_count), 0) as v from details where artist_name is not null
      group by artist_name),
c as (select title, artist_name, coalesce(sum(play_count), 0) as v from details
      where title is not null and artist_name is not null group by title, artist_name),
d as (select song_id, title, artist_name, count(user_id) as v from details
      where title is not null and artist_name is not null and song_id is not null
      group by title, artist_name, song_id),
ranked as (
  select 'active_listeners' as list, cast(row_number() over (order by v desc, user_id) as int) as rank,
         user_id, null as song_id, null as title, null as artist_name, cast(v as bigint) as value from a
  union all
  select 'artists', cast(row_number() over (order by v desc, artist_name) as int),
         null, null, null, artist_name, cast(v as bigint) from b
  union all
  select 'played_songs', cast(row_number() over (order by v desc, title, artist_name) as int),
         null, null, title, artist_name, cast(v as bigint) from c
  union all
  select 'listened_songs', cast(row_number() over (order by v desc, song_id) as int),
         null, song_id, title, artist_name, cast(v as bigint) from d)
select * from ranked where rank <= 10"""

PRUNED_PLAYS_SQL = f"""
with {CLEAN_TABLES}, {PRUNED_TABLES}
select p.ordinal, p.user_id, p.song_id, p.play_count, c.title, c.release, c.artist_name, c.year
from pruned p left join clean_catalogue c on p.song_id = c.song_id"""

MOST_PLAYED_SONGS_SQL = f"""
with {CLEAN_TABLES}, {PRUNED_TABLES}
select cast(row_number() over (order by count(*) desc, song_id) as int) as rank, song_id, count(*) as listeners
from pruned group by song_id order by listeners desc, song_id limit 100"""

BLOCK_TABLES = """
block_songs as (select song_id from pruned group by song_id order by count(*) desc, song_id limit 100),
block_users as (select user_id, count(*) as songs from pruned
                where song_id in (select song_id from block_songs)
                group by user_id order by songs desc, user_id limit 100)"""

MOST_INTERACTED_USERS_SQL = f"""
with {CLEAN_TABLES}, {PRUNED_TABLES}, {BLOCK_TABLES}
select cast(row_number() over (order by songs desc, user_id) as int) as rank, user_id, songs from block_users"""

DENSE_BLOCK_SQL = f"""
with {CLEAN_TABLES}, {PRUNED_TABLES}, {BLOCK_TABLES}
select u.user_id, s.song_id, coalesce(p.play_count, 0) as play_count
from block_users u cross join block_songs s
left join pruned p on p.user_id = u.user_id and p.song_id = s.song_id"""

LISTENING_DATA_AUDIT_SQL = f"""
with plays as (
  select *, trim(user_id, {BLANKS}) as u, trim(song_id, {BLANKS}) as s from play_counts),
placed as (
  select *, row_number() over w as place, first_value(play_count) over w as first_count
  from plays window w as (partition by u, s order by ordinal)),
songs as (
  select *, trim(song_id, {BLANKS}) as s, row_number() over () as pos from song_catalogue),
listed as (
  select *, row_number() over w as place, first_value(row(title, release, artist_name, year)) over w as first_song
  from songs window w as (partition by s order by pos)),
faults as (
  select 'play_counts' as table_name, unnest([
    {{'fault': 'null_id', 'rows': count(*) filter (u is null or s is null)}},
    {{'fault': 'null_count', 'rows': count(*) filter (play_count is null)}},
    {{'fault': 'padded_id', 'rows': count(*) filter (u <> user_id or s <> song_id)}},
    {{'fault': 'repeated_pair', 'rows': count(*) filter (place > 1)}},
    {{'fault': 'conflicting_pair', 'rows': count(*) filter (place > 1 and play_count is distinct from first_count)}},
    {{'fault': 'unknown_song', 'rows': count(*) filter (s is not null and s not in (select s from songs))}}]) as f,
    count(*) as total
  from placed
  union all
  select 'song_catalogue', unnest([
    {{'fault': 'padded_id', 'rows': count(*) filter (s <> song_id)}},
    {{'fault': 'repeated_song', 'rows': count(*) filter (place > 1)}},
    {{'fault': 'conflicting_song', 'rows': count(*) filter (
        place > 1 and row(title, release, artist_name, year) is distinct from first_song)}}]),
    count(*)
  from listed)
select table_name, f.fault as fault, f.rows as rows, total from faults"""

ARTIST_AUDIENCE_SQL = f"""
with {CLEAN_TABLES},
heard as (select * from details
          where user_id is not null and song_id is not null and artist_name is not null and play_count > 0),
per_listener as (select artist_name, user_id, sum(play_count) as plays from heard group by all),
audience as (select artist_name, count(*) as listeners, sum(plays) as play_count, median(plays) as median_plays,
                    max(plays) / sum(plays) as top_listener_share
             from per_listener group by artist_name),
played as (select artist_name, count(distinct song_id) as songs from heard group by artist_name),
artists as (select distinct artist_name from clean_catalogue where artist_name is not null)
select artist_name, coalesce(songs, 0) as songs, coalesce(listeners, 0) as listeners,
       cast(coalesce(play_count, 0) as bigint) as play_count, median_plays, top_listener_share
from artists left join audience using (artist_name) left join played using (artist_name)"""
