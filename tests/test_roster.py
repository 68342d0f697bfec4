import os
from datetime import datetime

from gridform.plans.ingest import roster_merge
from gridform.schemas import SCHEMAS


def write_changes(spark, root, changes):
    """Changes are (change_id, day, op) of driver 7, made up for the test."""
    schema = SCHEMAS["driver_roster"]
    rows = [{"change_id": i, "changed_at": datetime(2024, 1, day), "op": op, "driver_id": 7} for i, day, op in changes]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(
        os.path.join(root, "driver_roster.parquet"))


def test_older_change_does_not_bring_a_deleted_driver_back(spark, scratch):
    first, second, out = (os.path.join(scratch, n) for n in ("first", "second", "out"))
    write_changes(spark, first, [(1, 1, "upsert"), (3, 3, "delete")])
    write_changes(spark, second, [(2, 2, "upsert")])
    assert roster_merge(spark, first, out).count() == 0
    (run,) = os.listdir(out)
    stored = spark.read.parquet(os.path.join(out, run, "drivers"))
    assert roster_merge(spark, second, dimension=stored).count() == 0
    assert roster_merge(spark, second).count() == 1
