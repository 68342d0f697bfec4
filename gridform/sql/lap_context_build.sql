WITH cur AS (
    SELECT race_id, driver_id, lap_number, lap_time_ms, lap_start AS a, lap_start + to_microseconds(lap_time_ms * 1000) AS b
    FROM lap_timings WHERE driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap_number ORDER BY received_at DESC, lap_id DESC) = 1),
msg AS (
    SELECT race_id, status, changed_at FROM track_status WHERE status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, changed_at ORDER BY status_id DESC) = 1),
per AS (
    SELECT race_id, status, changed_at, lead(changed_at) OVER (PARTITION BY race_id ORDER BY changed_at) AS until FROM msg),
flags AS (
    SELECT *,
           EXISTS (SELECT 1 FROM pit_visits p WHERE p.race_id = c.race_id AND p.driver_id = c.driver_id
                   AND p.pit_in_at >= a AND p.pit_in_at < b) AS i,
           EXISTS (SELECT 1 FROM pit_visits p WHERE p.race_id = c.race_id AND p.driver_id = c.driver_id
                   AND p.pit_out_at >= a AND p.pit_out_at < b) AS o,
           EXISTS (SELECT 1 FROM per s WHERE s.race_id = c.race_id AND lower(trim(s.status)) <> 'clear'
                   AND s.changed_at < b AND coalesce(s.until > a, true) AND b > a) AS n
    FROM cur c)
SELECT race_id, driver_id, lap_number, lap_time_ms::DOUBLE / 1000 AS lap_time_s,
       CASE WHEN lap_time_ms IS NOT NULL THEN i END AS pit_in, CASE WHEN lap_time_ms IS NOT NULL THEN o END AS pit_out,
       CASE WHEN lap_time_ms IS NOT NULL THEN n END AS neutralised, lap_time_ms IS NOT NULL AND NOT (i OR o OR n) AS is_green
FROM flags
