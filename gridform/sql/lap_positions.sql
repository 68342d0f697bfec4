WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY race_id, driver_id, lap_number ORDER BY received_at DESC, lap_id DESC) AS rn
        FROM lap_timings WHERE driver_id IS NOT NULL)
    WHERE rn = 1),
crossed AS (
    SELECT race_id, lap_number, driver_id, epoch_ms(lap_start) + lap_time_ms AS crossed_ms
    FROM cur WHERE lap_time_ms IS NOT NULL AND lap_start IS NOT NULL)
SELECT race_id, lap_number, driver_id, make_timestamp(crossed_ms * 1000) AS crossed_at,
       row_number() OVER (PARTITION BY race_id, lap_number ORDER BY crossed_ms, driver_id)::INT AS position,
       (crossed_ms - min(crossed_ms) OVER (PARTITION BY race_id, lap_number)) / 1000.0 AS gap_to_leader_s
FROM crossed
