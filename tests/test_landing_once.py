"""Landings take effect once, whatever fails in between; stream, batch and maintenance share one lake."""

import collections
import os
import uuid

import pytest

from eventlake.plans import maintenance
from eventlake.session import new_work_dir
from eventlake.sources import lake, landings
from eventlake.streaming.sinks import append_to_log, create_log_table, delete_expired_events


def ids(df):
    return sorted(row[0] for row in df.select("id").collect())


@pytest.mark.parametrize("keys", [[], ["part"]])
@pytest.mark.parametrize("step", ["/part-", "_landed"])
def test_a_landing_cut_short_is_completed_once(spark, monkeypatch, keys, step):
    root = f"{new_work_dir(spark, 'landings')}/table"
    rows = spark.range(40).selectExpr("id", "id % 4 AS part").repartition(3)
    landings.land(rows, root, "earlier", keys)
    files, seen = landings._at, []

    def fail_at_the_second(session, path):
        seen.extend([path] if step in path else [])
        if len(seen) > 1:
            raise OSError("storage is away")
        return files(session, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(landings, "_at", fail_at_the_second)
        landings.land(rows, root, "later", keys)
    assert landings.land(rows, root, "later", keys)
    assert not landings.land(rows, root, "later", keys)
    assert ids(spark.read.parquet(root)) == sorted([*range(40)] * 2)


def test_names_last_as_long_as_their_folder(spark):
    first, second = new_work_dir(spark, "names"), new_work_dir(spark, "names")
    assert landings.lasting_name(spark, first) == landings.lasting_name(spark, first) != landings.lasting_name(spark, second)


def test_compaction_plans_files_by_their_stored_sizes(spark):
    table = f"sizes_{uuid.uuid4().hex[:8]}"
    work, target = new_work_dir(spark, "sizes"), 200_000
    lake.create_lake_table(spark, table, work)
    value = "rand(7) AS {0}".format
    rows = spark.range(40_000).selectExpr(
        *map(value, ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]), "id AS trip_id",
        value("trip_distance"), "1 AS passenger_count", "timestamp'2026-01-01' AS pickup_datetime",
        "timestamp'2026-01-01' AS dropoff_datetime", value("total_amount"), "'2026' AS year", "'01' AS month", "'01' AS day",
        "CASE WHEN id % 10 < 8 THEN '05' WHEN id % 1000 = 9 THEN '06' ELSE '07' END AS hour",
    )
    lake.append_once(rows.repartition(12), table, "many small files", max_records_per_file=500)
    lake.append_once(rows.where("hour = '07'").coalesce(1), table, "one large file")
    before = collections.Counter(tuple(row) for row in spark.table(table).collect())
    maintenance.compact(spark, table, target, files_per_job=5)
    for row in maintenance.file_sizes(spark, table).collect():
        assert row.largest_bytes <= target
        assert row.files <= (1 if row.total_bytes <= target else 2 * -(-row.total_bytes // target))
    assert collections.Counter(tuple(row) for row in spark.table(table).collect()) == before


def test_expired_log_events_stay_away(spark):
    day = 86_400_000
    events = spark.range(0, 7 * 24).selectExpr("id", f"id * {day // 24} AS timestamp_ms")
    table = f"log_{uuid.uuid4().hex[:8]}"
    create_log_table(spark, table, events)
    for _ in range(2):
        append_to_log(events, table, "week")
    delete_expired_events(spark, table, "1970-01-07 15:00:00", days=3)
    spark.sql(f"MSCK REPAIR TABLE {table}")
    assert ids(spark.table(table)) == [*range(3 * 24 + 15, 7 * 24)]
