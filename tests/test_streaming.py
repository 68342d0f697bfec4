import glob
import os
import re
from datetime import timedelta

import pytest

from gridform.operators.cleaning import current_laps
from gridform.operators.comparisons import lap_positions
from gridform.streaming import laps as streaming
from tests.builders import lap_rows, laps_frame

KEY = ["race_id", "driver_id", "lap_number", "lap_id", "lap_time_ms", "received_at"]


def feed_rows():
    rows = lap_rows(1, 7, [[90, 91, 92, 93]]) + lap_rows(1, 8, [[91, 95]]) + lap_rows(2, 7, [[99, 98]])
    fixes = [tuple([r[0] + 500, *r[1:7], r[7] + 3, *r[8:14], r[14] + timedelta(days=2)]) for r in rows[1:3]]
    no_driver = tuple([1, 1, None, None, *rows[0][4:]])
    return rows + [rows[0], rows[0]] + fixes + [no_driver]


def land(spark, rows, folder, parts):
    """Write the rows as ``parts`` files in arrival order, oldest first."""
    os.makedirs(folder, exist_ok=True)
    rows = sorted(rows, key=lambda r: (r[14], r[0]))
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if not chunk:
            continue
        tmp = os.path.join(os.path.dirname(folder), f"chunk-{i}")
        laps_frame(spark, chunk).coalesce(1).write.parquet(tmp)
        (src,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        dst = os.path.join(folder, f"feed-{i:03d}.parquet")
        os.link(os.path.join(tmp, src), dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def expected(spark, rows):
    return sorted(current_laps(laps_frame(spark, rows)).select(KEY).collect())


def test_stream_upsert_equals_batch(spark, scratch):
    rows = feed_rows()
    land(spark, rows, os.path.join(scratch, "landing"), 4)
    out = streaming.lap_upsert(spark, os.path.join(scratch, "landing"), os.path.join(scratch, "laps"),
                               os.path.join(scratch, "ckpt"))
    assert sorted(out.select(KEY).collect()) == expected(spark, rows)


def test_restart_from_checkpoint(spark, scratch):
    rows = feed_rows()
    landing = os.path.join(scratch, "landing")
    land(spark, rows, landing, 5)
    out = streaming.lap_upsert(spark, landing, os.path.join(scratch, "laps"), os.path.join(scratch, "ckpt"),
                               stop_after_batches=2)
    assert sorted(out.select(KEY).collect()) == expected(spark, rows)
    # Replaying every batch into the same table changes nothing.
    sink = streaming.LapUpsert(os.path.join(scratch, "laps"))
    sink(laps_frame(spark, rows), 0)
    again = streaming.read_upserted(spark, os.path.join(scratch, "laps"))
    assert sorted(again.select(KEY).collect()) == expected(spark, rows)


def test_running_order_and_windows(spark, scratch):
    rows = feed_rows()
    landing = os.path.join(scratch, "landing")
    land(spark, rows, landing, 3)
    board = {(r.race_id, r.driver_id): (r.laps_done, r.running_position) for r in
             streaming.running_order(spark, landing, os.path.join(scratch, "board"),
                                     os.path.join(scratch, "ckpt1")).collect()}
    # Driver 7 has done four laps of race 1, driver 8 two.
    assert board == {(1, 7): (4, 1), (1, 8): (2, 2), (2, 7): (2, 1)}
    windows = streaming.live_pace_windows(spark, landing, os.path.join(scratch, "wlaps"),
                                          os.path.join(scratch, "windows"), os.path.join(scratch, "ckpt2"))
    total = sum(r.laps for r in windows.collect())
    assert total == len(expected(spark, rows))


def test_live_lap_positions_follow_corrections(spark, scratch):
    rows = feed_rows()
    # A late correction makes driver 7's first lap slower than driver 8's.
    first = rows[0]
    rows.append(tuple([first[0] + 900, *first[1:7], 92_000, *first[8:14], first[14] + timedelta(days=3)]))
    landing = os.path.join(scratch, "landing")
    land(spark, rows, landing, 4)
    out = streaming.live_lap_positions(spark, landing, os.path.join(scratch, "laps"),
                                       os.path.join(scratch, "positions"), os.path.join(scratch, "ckpt"))
    cols = ["race_id", "lap_number", "driver_id", "position", "gap_to_leader_s"]
    want = sorted(lap_positions(current_laps(laps_frame(spark, rows))).select(cols).collect())
    assert sorted(out.select(cols).collect()) == want
    leader = [r for r in want if r.race_id == 1 and r.lap_number == 1 and r.position == 1]
    assert [r.driver_id for r in leader] == [8]


def later(row, lap_time_ms, days=2):
    """A correction of a delivered lap."""
    return tuple([row[0] + 500 * days, *row[1:7], lap_time_ms, *row[8:14], row[14] + timedelta(days=days)])


def test_race_without_usable_laps_left_has_no_windows_or_positions(spark, scratch):
    rows = lap_rows(1, 7, [[90, 91]]) + lap_rows(5, 7, [[95]])
    rows.append(later(rows[-1], None))
    landing = os.path.join(scratch, "landing")
    land(spark, rows, landing, 4)
    windows = streaming.live_pace_windows(spark, landing, os.path.join(scratch, "laps1"), os.path.join(scratch, "windows"),
                                          os.path.join(scratch, "ckpt1"))
    assert {r.race_id for r in windows.collect()} == {1}
    positions = streaming.live_lap_positions(spark, landing, os.path.join(scratch, "laps2"),
                                             os.path.join(scratch, "positions"), os.path.join(scratch, "ckpt2"))
    assert {r.race_id for r in positions.collect()} == {1}


def test_failed_and_repeated_batch_keeps_earlier_laps(spark, scratch):
    rows, target = feed_rows(), os.path.join(scratch, "laps")

    def stop(*_):
        raise RuntimeError("stopped after the write")

    streaming.LapUpsert(target)(laps_frame(spark, rows[:4]), 0)
    with pytest.raises(RuntimeError):
        streaming.LapUpsert(target, after=stop)(laps_frame(spark, rows[4:]), 1)
    streaming.LapUpsert(target)(laps_frame(spark, rows[4:]), 1)
    assert sorted(streaming.read_upserted(spark, target).select(KEY).collect()) == expected(spark, rows)


def test_scan_opens_only_touched_races(spark, scratch):
    target = os.path.join(scratch, "laps")
    streaming.LapUpsert(target)(laps_frame(spark, feed_rows()), 0)
    found = streaming.laps_of_races(spark, target, spark.createDataFrame([(2,)], "race_id bigint"))
    assert {r.race_id for r in found.collect()} == {2}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*race_id[^\]]* = 2\)", plan)


def test_time_limit_stops_the_query_and_raises(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, feed_rows(), landing, 3)
    query = streaming.start(streaming.read_feed(spark, landing), streaming.LapUpsert(os.path.join(scratch, "laps")),
                            os.path.join(scratch, "ckpt"))
    with pytest.raises(TimeoutError):
        streaming.run_until(query, timeout_s=0)
    assert not query.isActive


def test_backlog_of_many_files_takes_few_batches(spark, scratch):
    rows = [r for race in range(1, 5) for r in lap_rows(race, 7, [[90, 91, 92, 93, 94]])] + feed_rows()[-5:]
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "laps")
    land(spark, rows, landing, 25)
    out = streaming.lap_upsert(spark, landing, target, os.path.join(scratch, "ckpt"))
    assert sorted(out.select(KEY).collect()) == expected(spark, rows)
    versions = [f for f in os.listdir(target) if f.startswith("version=")]
    assert 1 < len(versions) <= streaming.BACKLOG_BATCHES


def test_many_races_share_files(spark, scratch):
    rows, target = [r for race in range(1, 101) for r in lap_rows(race, 7, [[90, 91]])], os.path.join(scratch, "laps")
    streaming.LapUpsert(target)(laps_frame(spark, rows), 0)
    files = [f for _, _, names in os.walk(target) for f in names if f.endswith(".parquet")]
    assert len(files) <= streaming.RACE_GROUPS
    found = streaming.laps_of_races(spark, target, spark.createDataFrame([(2,), (2 + streaming.RACE_GROUPS,)], "race_id bigint"))
    assert sorted(r.race_id for r in found.collect()) == [2, 2, 2 + streaming.RACE_GROUPS, 2 + streaming.RACE_GROUPS]
    assert sorted(streaming.read_upserted(spark, target).select(KEY).collect()) == expected(spark, rows)


def test_batches_meet_earlier_laps_of_their_races(spark, scratch):
    group, target, passed = streaming.RACE_GROUPS, os.path.join(scratch, "laps"), []
    first, other = lap_rows(1, 7, [[90, 91]]), lap_rows(1 + group, 7, [[92]])
    no_race = tuple([77, None, *first[0][2:]])
    batches = [first, other, [later(first[0], 95_000), later(other[0], 96_000), no_race], lap_rows(1, 8, [[93]]), [no_race]]
    for i, rows in enumerate(batches):
        # The first version comes from a job without derived tables, which lists no races.
        after = (lambda laps, *_: passed.append(sorted(laps.where("race_id is not null").select(KEY).collect()))) if i else None
        streaming.LapUpsert(target, after=after)(laps_frame(spark, rows), i)
    for i, laps in enumerate(passed, 1):
        races, seen = {r[1] for r in batches[i]}, [r for b in batches[:i + 1] for r in b if r[1] is not None]
        assert laps == [r for r in expected(spark, seen) if r.race_id in races]
    assert len(passed) == 4


def test_batch_opens_no_version_without_its_races(spark, scratch):
    target, passed = os.path.join(scratch, "laps"), []
    streaming.LapUpsert(target, after=lambda *_: None)(laps_frame(spark, lap_rows(1, 7, [[90, 91]])), 0)
    (stored,) = [f for f in glob.glob(os.path.join(target, "*", "*", "*.parquet")) if "=-1" not in f]
    with open(stored, "wb") as file:  # Made up for the test: a damaged file shows whether it is opened.
        file.write(b"not a Parquet file")
    other = lap_rows(1 + streaming.RACE_GROUPS, 7, [[92, 93]])
    streaming.LapUpsert(target, after=lambda laps, *_: passed.extend(laps.select(KEY).collect()))(laps_frame(spark, other), 1)
    assert sorted(passed) == expected(spark, other)
