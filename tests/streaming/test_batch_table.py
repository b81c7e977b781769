import shutil
from random import Random

import pytest

from cabstand.sources.versions import VersionedFolder
from cabstand.streaming import batch_table, ingest
from cabstand.streaming.batch_table import TOMBSTONE_COLUMN, BatchTable, TableLayout
from cabstand.streaming.runner import run_until_caught_up
from tests.building import line, message

LAYOUT = TableLayout("name int, amount int", key=["name"], cluster_by=["name"])


def changes(spark, amounts):
    """Build a DataFrame of change records; an amount of 0 produces a tombstone for its key."""
    values_sql = ", ".join(
        f"({key}, {amount}, {amount == 0})" for key, amount in amounts.items()
    )
    return spark.sql(
        f"VALUES {values_sql} AS changes(name, amount, {TOMBSTONE_COLUMN})"
    ).coalesce(1)


def test_upserts_and_deletes_stay_correct_across_compaction_and_version_expiry(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "SEGMENTS_PER_MERGE", 3)
    monkeypatch.setattr(batch_table, "READABLE_VERSIONS", 2)
    table, rng, expected = BatchTable(spark, str(tmp_path), LAYOUT), Random(5), {}
    for batch_id in range(14):
        amounts = {key: rng.randrange(3) for key in rng.sample(range(9), 3)}
        table.write(batch_id, changes(spark, amounts))
        assert dict(table.read(before=batch_id).collect()) == expected
        expected = {
            key: amount for key, amount in (expected | amounts).items() if amount
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(list(tmp_path.glob("v*"))) == 4


def test_batch_replay_is_idempotent(spark, tmp_path):
    for _ in range(2):
        table = BatchTable(spark, str(tmp_path), TableLayout(LAYOUT.columns))
        table.write(0, changes(spark, {1: 5}))
    assert table.read().collect() == [(1, 5)]


def test_rejects_stream_with_different_checkpoint(spark, feed):
    feed.send(feed.trips, message(line(), 0))
    feed.run(ingest.start_trip_upserts, feed.trips, feed.output)
    with pytest.raises(Exception, match="another checkpoint"):
        run_until_caught_up(spark, ingest.start_trip_upserts, feed.trips, feed.output)


def test_obsolete_versions_from_previous_runs_are_safe_to_delete(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "SEGMENTS_PER_MERGE", 3)
    path = tmp_path / "table"
    vacuumed_path = tmp_path / "tidied"
    for batch_id in range(8):
        BatchTable(spark, str(path), LAYOUT).write(
            batch_id, changes(spark, {batch_id % 5: 1 + batch_id})
        )
    obsolete_paths = VersionedFolder(spark, str(path)).obsolete(keep=2)
    shutil.copytree(
        path,
        vacuumed_path,
        ignore=lambda parent, names: [
            n for n in names if f"{parent}/{n}" in obsolete_paths
        ],
    )
    assert len(list(vacuumed_path.glob("v*"))) == 4
    table = BatchTable.open(spark, str(vacuumed_path))
    assert dict(table.read().collect()) == {0: 6, 1: 7, 2: 8, 3: 4, 4: 5}
    assert dict(table.read(before=7).collect())[2] == 3
