WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY race_id, driver_id, lap_number ORDER BY received_at DESC, lap_id DESC) AS rn
        FROM lap_timings WHERE driver_id IS NOT NULL)
    WHERE rn = 1), last AS (
    SELECT race_id, driver_id, lap_number AS laps_done, lap_start AS last_lap_start
    FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap_number DESC) AS rn FROM cur)
    WHERE rn = 1)
SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY laps_done DESC, last_lap_start, driver_id)::INT
           AS running_position
FROM last
