"""The snapshot history compacts only the days that changed, and staged rows
do not outlive their use."""

from __future__ import annotations

from datetime import datetime

from featurekiln import schemas
from featurekiln.plans.stores import SnapshotStore
from featurekiln.session import staged_table
from featurekiln.sources.storage import list_children, path_exists


def _snapshots(spark, *keys):
    """Snapshots of (entity, as-of time, clicks)."""
    rows = [(entity, as_of, "v1", clicks, 1, 0.0, datetime(2026, 3, 1, clicks), 0.0, None, 0.0) for entity, as_of, clicks in keys]
    return spark.createDataFrame(rows, schemas.SNAPSHOT)


def test_compaction_rewrites_changed_days_only(spark, scratch):
    first, second = datetime(2026, 3, 2, 9), datetime(2026, 3, 3, 9)
    history = SnapshotStore(spark, f"{scratch}/history")
    history.append(_snapshots(spark, ("a", first, 1), ("a", first, 2), ("a", None, 1), ("b", None, 3)))
    history.compact()
    history.append(_snapshots(spark, ("a", second, 4), ("a", second, 5), ("a", None, 6)))
    path = history.compact()
    days = {name for name in list_children(spark, path) if name.startswith("as_of_date=")}
    assert days == {"as_of_date=2026-03-03", "as_of_date=__HIVE_DEFAULT_PARTITION__"}
    got = {(r["entity_id"], r["as_of_ts"], r["clicks_1h"]) for r in history.read().collect()}
    assert got == {("a", first, 2), ("a", second, 5), ("a", None, 6), ("b", None, 3)}
    assert history.read().count() == len(got) and history.compact() is None


def test_chosen_days_are_read_by_partition(spark, scratch):
    history = SnapshotStore(spark, f"{scratch}/pruned")
    history.append(_snapshots(spark, ("a", datetime(2026, 3, 2, 9), 1), ("a", datetime(2026, 3, 3, 9), 2)))
    day = history.table.read(partitions={"2026-03-03"})
    assert [r["clicks_1h"] for r in day.collect()] == [2]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "2026-03-03" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]


def test_staged_rows_go_after_use(spark):
    with staged_table(spark.range(5), "numbers") as rows:
        folder = rows.inputFiles()[0].rsplit("/", 1)[0]
        assert rows.count() == 5
    assert not path_exists(spark, folder)
