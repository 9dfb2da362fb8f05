"""CSV deliveries: values arrive unchanged, malformed records are set apart with their text."""

from __future__ import annotations

import pytest

from encore.plans.deliveries import import_deliveries
from encore.sources.deliveries import read_delivery
from encore.sources.tables import PLAY_COUNTS_SCHEMA, read_play_counts

# Records made up for the test; some are malformed on purpose.
SOUND = {
    "1,ann,SO1,3": (1, "ann", "SO1", 3),
    '2,,"",': (2, None, "", None),
    '3," b,""c""", SO2\t,0': (3, ' b,"c"', " SO2\t", 0),
    '4,"two\nlines",SO3,1': (4, "two\nlines", "SO3", 1),
    "5,5\" disc,　SO4,1": (5, '5" disc', "　SO4", 1),
}
BAD = ["6,ann,SO1", "7,ann,SO1,3,x", "8,ann,SO1,many", "9.5,ann,SO1,1", '10,"a ""b""",SO1', "11,ann,SO1,99999999999999999999"]
HEADER = "ordinal,user_id,song_id,play_count"


def write(folder, *files):
    folder.mkdir()
    for k, records in enumerate(files):
        (folder / f"{k}.csv").write_bytes("\n".join([HEADER, *records, ""]).encode())
    return str(folder)


def test_values_and_bad_records(spark, tmp_path):
    mixed = [r for pair in zip([*SOUND, "12,z,z,1"], BAD, strict=True) for r in pair]
    rows = [tuple(r) for r in read_delivery(spark, write(tmp_path / "plays", mixed, []), PLAY_COUNTS_SCHEMA).collect()]
    assert [r[:4] for r in rows if r[4] is None] == [*SOUND.values(), (12, "z", "z", 1)]
    assert [r for r in rows if r[4] is not None] == [(None,) * 4 + (text,) for text in BAD]


def test_unclosed_quote_spoils_one_line(spark, tmp_path):
    path = write(tmp_path / "plays", ["1,a,b,1", '2,"a,b,1', "3,a,b,1"])
    rows = read_delivery(spark, path, PLAY_COUNTS_SCHEMA, multi_line=False).collect()
    assert [(r["ordinal"], r["bad_record"]) for r in rows] == [(1, None), (None, '2,"a,b,1'), (3, None)]


def test_other_header_stops(spark, tmp_path):
    path = write(tmp_path / "plays", ["1,a,b,1"])
    (tmp_path / "plays" / "0.csv").write_text("user_id,ordinal,song_id,play_count\na,1,b,1\n")
    with pytest.raises(Exception, match="header"):
        read_delivery(spark, path, PLAY_COUNTS_SCHEMA).collect()


def test_import_writes_three_tables(spark, tmp_path):
    plays = write(tmp_path / "plays", ["1,a,b,1", "2,a,b"])
    songs = tmp_path / "songs.csv"
    songs.write_text('song_id,title,release,artist_name,year\nSO1,"A, B",,x,0\nSO2,t,r,x,never\n')
    out = str(tmp_path / "out")
    rows = import_deliveries(spark, plays, str(songs), out).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "a", "b", 1, None), (None, None, None, None, "2,a,b")]
    stored = {name: sorted(map(tuple, spark.read.parquet(f"{out}/deliveries/{name}").collect())) for name in ("plays", "songs", "bad_records")}
    assert stored == {
        "plays": [(1, "a", "b", 1)],
        "songs": [("SO1", "A, B", None, "x", 0)],
        "bad_records": [("plays", "2,a,b"), ("songs", "SO2,t,r,x,never")],
    }


def test_strict_reader_agrees(spark, tmp_path):
    records = {r: row for r, row in SOUND.items() if "\n" not in r}
    write(tmp_path / "play_counts.csv", records)
    assert [tuple(r) for r in read_play_counts(spark, str(tmp_path), "csv").collect()] == list(records.values())
    (tmp_path / "play_counts.csv" / "1.csv").write_text(f"{HEADER}\n{BAD[0]}\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_play_counts(spark, str(tmp_path), "csv").collect()
