"""Plain-SQL statements of the cleaning rules, for checking jobs in another engine.

The statements run on DuckDB over views named like the raw tables
(``song_catalogue``, ``play_counts``, ``house_train``, ``house_test``).  They
restate what a job returns in the simplest relational form, with no concern
for scale.  ``row_number() over ()`` follows the scan order, which is file
order for a single-file view.
"""

from __future__ import annotations

from encore.functions.text import UNICODE_BLANKS

# The Unicode white-space characters as a SQL expression.
BLANKS = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_BLANKS) + ")"

CLEAN_TABLES = f"""
clean_catalogue as (
  select song_id, title, release, artist_name, year from (
    select s.*, row_number() over (partition by song_id order by _pos) as _rn from (
      select trim(song_id, {BLANKS}) as song_id, title, release, artist_name, year,
             row_number() over () as _pos
      from song_catalogue) s) t
  where _rn = 1),
clean_plays as (
  select ordinal, user_id, song_id, play_count from (
    select p.*, row_number() over (partition by user_id, song_id order by ordinal) as _rn from (
      select ordinal, trim(user_id, {BLANKS}) as user_id, trim(song_id, {BLANKS}) as song_id, play_count
      from play_counts) p) t
  where _rn = 1),
details as (
  select p.ordinal, p.user_id, p.song_id, p.play_count, c.title, c.release, c.artist_name, c.year
  from clean_plays p left join clean_catalogue c on p.song_id = c.song_id)"""


def pruned_tables(n_songs: int = 10_000, n_users: int = 10_000, plays: str = "clean_plays") -> str:
    """CTEs top_songs, top_users and pruned over a table of clean plays."""
    return f"""
top_songs as (
  select song_id from {plays} where song_id is not null
  group by song_id order by count(*) desc, song_id limit {n_songs}),
top_users as (
  select user_id from {plays}
  where user_id is not null and song_id in (select song_id from top_songs)
  group by user_id order by count(*) desc, user_id limit {n_users}),
pruned as (
  select ordinal, user_id, song_id, play_count from {plays}
  where user_id is not null and song_id is not null
    and song_id in (select song_id from top_songs)
    and user_id in (select user_id from top_users))"""


PRUNED_TABLES = pruned_tables()

# Ratings are plays without a missing id or count; the cuts count only those.
RATED_TABLES = f"""
rated_plays as (
  select * from clean_plays where user_id is not null and song_id is not null and play_count is not null),
{pruned_tables(plays="rated_plays")}"""
