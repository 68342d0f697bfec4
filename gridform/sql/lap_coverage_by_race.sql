WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY race_id, driver_id, lap_number ORDER BY received_at DESC, lap_id DESC) AS rn
        FROM lap_timings WHERE driver_id IS NOT NULL)
    WHERE rn = 1), raw AS (
    SELECT race_id, count(*) AS raw_rows, count(DISTINCT lap_id) AS distinct_lap_ids,
           count(*) FILTER (WHERE driver_id IS NULL) AS no_driver,
           count(DISTINCT lap_id) FILTER (WHERE driver_id IS NOT NULL) AS with_driver
    FROM lap_timings GROUP BY race_id),
c AS (
    SELECT race_id, count(*) AS current_laps,
           count(*) FILTER (WHERE lap_time_ms IS NOT NULL AND stint IS NOT NULL) AS lenient_laps,
           count(*) FILTER (WHERE lap_time_ms IS NOT NULL AND stint IS NOT NULL AND sector1_ms IS NOT NULL
                            AND sector2_ms IS NOT NULL AND sector3_ms IS NOT NULL) AS strict_laps
    FROM cur GROUP BY race_id)
SELECT race_id, raw_rows, distinct_lap_ids, no_driver, coalesce(current_laps, 0) AS current_laps,
       with_driver - coalesce(current_laps, 0) AS superseded, coalesce(lenient_laps, 0) AS lenient_laps,
       coalesce(strict_laps, 0) AS strict_laps
FROM raw LEFT JOIN c USING (race_id)
