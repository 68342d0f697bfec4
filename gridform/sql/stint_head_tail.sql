WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY race_id, driver_id, lap_number ORDER BY received_at DESC, lap_id DESC) AS rn
        FROM lap_timings WHERE driver_id IS NOT NULL)
    WHERE rn = 1),
len AS (
    SELECT race_id, driver_id, lap_number, stint, lap_time_ms::DOUBLE / 1000 AS lap_time_s,
           sector1_ms::DOUBLE / 1000 AS sector1_s, sector2_ms::DOUBLE / 1000 AS sector2_s,
           sector3_ms::DOUBLE / 1000 AS sector3_s, lap_start
    FROM cur WHERE lap_time_ms IS NOT NULL AND stint IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, stint ORDER BY lap_number) AS k,
           count(*) OVER (PARTITION BY race_id, driver_id, stint) AS n
    FROM len),
stints AS (
    SELECT race_id, driver_id, stint, count(*) AS n_laps, avg(lap_time_s) AS stint_mean_s,
           avg(lap_time_s) FILTER (WHERE k <= 3) AS head_s,
           avg(lap_time_s) FILTER (WHERE k > n - 3) AS tail_s
    FROM numbered GROUP BY race_id, driver_id, stint)
SELECT * FROM stints
