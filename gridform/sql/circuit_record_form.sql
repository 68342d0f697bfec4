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
    FROM numbered GROUP BY race_id, driver_id, stint),
laps_agg AS (
    SELECT race_id, driver_id, avg(lap_time_s) AS avg_lap_s,
           coalesce(stddev_samp(lap_time_s), 0) AS lap_std_s,
           coalesce(var_samp(lap_time_s), 0) AS lap_var_s, count(*) AS total_laps,
           avg(sector1_s) AS mean_sector1_s, avg(sector2_s) AS mean_sector2_s,
           avg(sector3_s) AS mean_sector3_s
    FROM len GROUP BY race_id, driver_id),
stint_agg AS (
    SELECT race_id, driver_id,
           avg(tail_s - head_s) FILTER (WHERE n_laps >= 6) AS tire_deg_s,
           count(*) FILTER (WHERE n_laps >= 6) AS long_stints,
           avg(stint_mean_s) FILTER (WHERE n_laps >= 3) AS avg_stint_pace_s
    FROM stints GROUP BY race_id, driver_id),
drs AS (
    SELECT l.*, s.tire_deg_s, s.long_stints, s.avg_stint_pace_s
    FROM laps_agg l JOIN stint_agg s USING (race_id, driver_id)),
res AS (
    SELECT DISTINCT race_id, driver_id, driver, full_name, driver_number, team,
           CASE WHEN isfinite(TRY_CAST(trim(position) AS DOUBLE)) THEN TRY_CAST(trim(position) AS DOUBLE) END
               AS finish_position,
           status, points
    FROM race_classification),
lfeat AS (
    SELECT d.race_id, d.driver_id, d.avg_lap_s, d.lap_std_s, d.lap_var_s, d.total_laps, d.tire_deg_s,
           d.avg_stint_pace_s, d.mean_sector1_s, d.mean_sector2_s, d.mean_sector3_s,
           r.full_name, r.driver_number, r.team, r.finish_position
    FROM drs d LEFT JOIN res r USING (race_id, driver_id))
, ent AS (SELECT DISTINCT race_id, driver_id FROM qualifying_results WHERE coalesce(q3_ms, q2_ms, q1_ms) IS NOT NULL),
past AS (
    SELECT c.circuit_id, c.race_start, f.driver_id, f.race_id AS visit, f.finish_position,
           f.avg_lap_s / avg(f.avg_lap_s) OVER (PARTITION BY f.race_id) AS ratio
    FROM lfeat f JOIN race_calendar c USING (race_id) WHERE c.status = 'completed')
SELECT e.race_id, e.driver_id, count(p.visit) AS visits, avg(p.finish_position) AS avg_finish, min(p.finish_position) AS best_finish,
       avg(p.ratio) AS pace_ratio
FROM ent e JOIN race_calendar c USING (race_id)
LEFT JOIN past p ON p.circuit_id = c.circuit_id AND p.driver_id = e.driver_id AND p.race_start < c.race_start
GROUP BY ALL
