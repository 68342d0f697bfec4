"""Ingest jobs: the tables they store, and how often they go through their input."""

import glob
import os
from datetime import timedelta

from gridform.operators.cleaning import current_laps, superseded_deliveries
from gridform.plans import ingest
from tests.builders import lap_rows, laps_frame


def changed(row, **columns):
    """A lap row with other values in some columns."""
    place = {"lap_id": 0, "race_id": 1, "driver_id": 2, "lap_number": 5, "lap_time_ms": 7, "received_at": 14}
    return tuple({place[c]: v for c, v in columns.items()}.get(i, old) for i, old in enumerate(row))


def odd_feed():
    """Laps sent again, corrected, without a driver, and with nulls in their key."""
    rows = lap_rows(1, 7, [[90, 91, 92]]) + lap_rows(2, 8, [[90, 91]])
    later = rows[1][14] + timedelta(days=1)
    corrected = changed(rows[1], lap_id=900, lap_time_ms=95_000, received_at=later)
    no_driver = changed(rows[0], lap_id=901, driver_id=None)
    no_lap = [changed(rows[2], lap_id=i, lap_number=None, received_at=later + timedelta(hours=i)) for i in (902, 903)]
    no_race = changed(rows[3], lap_id=904, race_id=None)
    return [*rows, rows[0], rows[0], rows[1], corrected, corrected, no_driver, no_driver, *no_lap, no_lap[0], no_race, no_race]


def stored(spark, out, table):
    (path,) = glob.glob(os.path.join(out, "*", table))
    return spark.read.parquet(path)


def test_lap_feed_ingest_stores_current_laps_and_quarantine(spark, scratch):
    laps_frame(spark, odd_feed()).write.parquet(os.path.join(scratch, "lap_timings.parquet"))
    feed, out = laps_frame(spark, odd_feed()), os.path.join(scratch, "out")
    got = ingest.lap_feed_ingest(spark, scratch, out)
    current = current_laps(feed)
    assert sorted(map(str, got.drop("is_usable").collect())) == sorted(map(str, current.collect()))
    want = superseded_deliveries(feed, current)
    found = stored(spark, out, "quarantine").select(*want.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    assert {r.reason for r in want.collect()} == {"no_driver", "repeat", "superseded"}


def test_lap_feed_ingest_reads_the_feed_once(spark, scratch, monkeypatch):
    rows, seen = odd_feed(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    feed = laps_frame(spark, rows)
    monkeypatch.setattr(ingest, "read_table", lambda *_, **__: feed.mapInArrow(counted, feed.schema))
    ingest.lap_feed_ingest(spark, scratch, os.path.join(scratch, "out"))
    assert seen.value == len(rows)
