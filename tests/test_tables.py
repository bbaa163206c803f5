"""Tests for result table read consistency after retries, crashes, deletes and compaction."""

import shutil

import pytest

from parceltide.functions.times import EPOCH, SECOND, to_micros
from parceltide.operators.broadcast import literal_rows
from parceltide.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct
from parceltide.sources import tables
from parceltide.sources.tables import AppendTable, KeyedTable
from tests.builders import values

SCHEMA = struct(key=STRING, value=LONG, stamp=TIMESTAMP, _deleted=BOOLEAN)


def make_changes(spark, *entries):
    """Build a change DataFrame from ``(key, value[, epoch_seconds])`` tuples. A ``None`` value marks a delete."""
    rows = [
        (key, value, EPOCH + sum(seconds) * SECOND, value is None)
        for key, value, *seconds in entries
    ]
    return literal_rows(spark, rows, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "a table", ["key"], time="stamp")


def test_upsert_is_last_write_wins_including_null_keys(spark, table):
    table.upsert(make_changes(spark, ("a", 1), ("b", 1), (None, 1)))
    table.upsert(make_changes(spark, ("a", 2), ("b", None), (None, 2)))
    assert values(table.read(), "key", "value") == [(None, 2), ("a", 2)]
    assert values(table.read(last=0), "value") == [1, 1, 1]
    assert values(
        table.read(matching=make_changes(spark, (None, 0))), "key", "value"
    ) == [(None, 2)]


def test_higher_version_takes_precedence_over_later_write(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], version="stamp")
    table.upsert(make_changes(spark, ("a", 1, 9), ("b", 1, 5)))
    table.upsert(make_changes(spark, ("a", 2, 5), ("b", 2, 5)))
    assert values(table.read(), "key", "value") == [("a", 1), ("b", 2)]


def test_append_is_idempotent_and_rejects_older_write_id(spark, tmp_path):
    first_commit = AppendTable(spark, tmp_path).append(make_changes(spark, ("a", 1)), 5)
    reopened = AppendTable(spark, tmp_path)
    assert reopened.append(make_changes(spark, ("a", 2)), 5) == first_commit
    assert values(reopened.read(), "value") == [1]
    with pytest.raises(ValueError, match="older"):
        reopened.append(make_changes(spark, ("a", 3)), 4)


def test_uncommitted_rows_are_not_visible(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table.folder, "publish_text", lambda *_: 1 / 0)
        table.append(make_changes(spark, ("lost", 1)), 0)
    table.append(make_changes(spark, ("kept", 1)), 0)
    assert values(table.read(), "key") == ["kept"]


def test_high_water_marks_are_monotonic_and_survive_empty_writes(spark, table):
    for batch in ([("a", 1, 7)], [("b", 1, 3)], []):
        table.upsert(make_changes(spark, *batch), marks={"cursor": "stamp"})
    assert table.marks()["cursor"] == to_micros(EPOCH + 7 * SECOND)


def test_read_since_prunes_old_writes_without_returning_stale_versions(spark, table):
    table.upsert(make_changes(spark, ("old", 1, 1)))
    table.upsert(make_changes(spark, ("moved", 1, 20), ("new", 1, 20)))
    table.upsert(make_changes(spark, ("moved", 2, 2)))
    recent_df = table.read(since=EPOCH + 10 * SECOND)
    assert values(recent_df, "key") == ["new"]
    assert not any("write_id=0" in path for path in recent_df.inputFiles())
    assert [
        "write_id=0" in path for path in table.unused_folders(EPOCH + 10 * SECOND)
    ] == [True]


def test_compaction_preserves_current_rows_and_change_feed(spark, table):
    table.upsert(make_changes(spark, ("a", 1), ("b", 1), ("c", 1)))
    table.upsert(make_changes(spark, ("a", 2), ("b", None)))
    table.merge_recent()
    assert table.unused_folders() == []
    table.compact()
    assert len(table.unused_folders()) == table.history().count() == 2
    table.upsert(make_changes(spark, ("c", 3)))
    assert values(table.read(), "key", "value") == [("a", 2), ("c", 3)]
    assert values(table.changes(first=1), "key", "_deleted") == [
        ("a", False),
        ("b", True),
        ("c", False),
    ]


def test_merge_recent_skips_large_old_write_and_preserves_tombstones(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SCATTERED_WRITES", 3)
    expected = dict.fromkeys("abcdef", 0)
    table.upsert(make_changes(spark, *expected.items()))
    for key, value in [("a", None), ("b", 1), ("c", None), ("a", 2)]:
        table.upsert(make_changes(spark, (key, value)))
        table.merge_recent()
        expected[key] = value
        assert values(table.read(), "key", "value") == [
            entry for entry in expected.items() if entry[1] is not None
        ]
    assert values(table.history().select("write_id").distinct(), "write_id") == [0, 4]
    table.compact()
    assert values(table.history(), "key") == list("abdef")


def test_table_remains_usable_after_removing_unused_files(spark, table, tmp_path):
    for value in range(3):
        table.upsert(make_changes(spark, ("a", value, 9 - value)))
    table.compact()
    unused_paths = {*table.unused_folders(), *table.unused_commit_files()}
    assert len(unused_paths) == 5

    def ignore_unused(directory, names):
        return [name for name in names if f"{directory}/{name}" in unused_paths]

    vacuumed_table = KeyedTable(
        spark,
        shutil.copytree(table.folder.path, tmp_path / "kept", ignore=ignore_unused),
        ["key"],
    )
    vacuumed_table.upsert(make_changes(spark, ("a", -1)), 2)
    vacuumed_table.upsert(make_changes(spark, ("b", 3)))
    assert values(vacuumed_table.read(), "key", "value") == [("a", 2), ("b", 3)]
    assert vacuumed_table.marks()["time"] == to_micros(EPOCH + 9 * SECOND)


def test_reading_table_without_commits_requires_schema(spark, tmp_path):
    assert AppendTable(spark, tmp_path, schema=SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        AppendTable(spark, tmp_path).read()


def test_high_water_mark_beyond_datetime_max_round_trips_exactly(spark, tmp_path):
    AppendTable(spark, tmp_path, time="stamp").append(
        spark.sql(f"SELECT timestamp_micros({2**60 + 1}) AS stamp")
    )
    assert AppendTable(spark, tmp_path).marks() == {"time": 2**60 + 1}


def test_writer_caches_commit_listing(spark, table, monkeypatch):
    with table.as_writer():
        monkeypatch.setattr(table.folder, "names", None)
        table.upsert(make_changes(spark, ("a", 1), ("b", 1)))
        table.upsert(table.replacing(make_changes(spark, ("a", 2)).drop("_deleted")))
        assert values(table.read(), "key", "value") == [("a", 2)]
