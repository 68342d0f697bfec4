"""Small input tables built in the tests, shaped like the real ones."""

from __future__ import annotations

from datetime import datetime, timedelta

from gridform.schemas import LAP_TIMINGS

T0 = datetime(2024, 3, 1, 12, 0, 0)


def lap_rows(race_id: int, driver_id: int, stints: list[list[float]], team: str = "T",
             first_lap: int = 1, lap_id_base: int = 0, sectors: bool = True) -> list[tuple]:
    """One delivery per lap: stints are lists of lap times in seconds."""
    rows = []
    lap = first_lap
    for s, times in enumerate(stints, start=1):
        for t in times:
            ms = int(round(t * 1000))
            sec = (ms // 4, ms // 2, ms - ms // 4 - ms // 2) if sectors else (None, None, None)
            start = T0 + timedelta(seconds=90 * lap)
            rows.append((lap_id_base + race_id * 100_000 + driver_id * 1000 + lap, race_id, driver_id,
                         f"D{driver_id}", team, lap, s, ms, *sec, "SOFT", 1.0, start,
                         start + timedelta(seconds=100)))
            lap += 1
    return rows


def laps_frame(spark, rows):
    return spark.createDataFrame(rows, LAP_TIMINGS)
