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
    FROM cur WHERE lap_time_ms IS NOT NULL AND stint IS NOT NULL AND sector1_ms IS NOT NULL
      AND sector2_ms IS NOT NULL AND sector3_ms IS NOT NULL),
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
tracks AS (
    SELECT c.race_id, c.circuit_id, coalesce(t.downforce, 2) AS downforce_score,
           t.energy_pct, t.full_throttle_pct, t.throttle_recovery_ratio, t.recovery_index
    FROM race_calendar c LEFT JOIN circuits t USING (circuit_id)),
sfeat AS (
    SELECT d.*, k.downforce_score FROM drs d JOIN tracks k USING (race_id)),
quali AS (
    SELECT race_id, driver_id, driver, driver_number, full_name, team,
           coalesce(q3_ms, q2_ms, q1_ms)::DOUBLE / 1000 AS qualifying_time_s,
           CASE WHEN isfinite(TRY_CAST(trim(position) AS DOUBLE)) THEN TRY_CAST(trim(position) AS DOUBLE) END
               AS qualifying_position
    FROM (SELECT DISTINCT * FROM qualifying_results)
    WHERE coalesce(q3_ms, q2_ms, q1_ms) IS NOT NULL),
tg AS (
    SELECT race_id AS target, championship, season, race_seq AS tseq, circuit_id AS tcircuit
    FROM race_calendar WHERE status = 'scheduled'),
pairs AS (
    SELECT tg.target, c.race_id AS hist, c.race_seq AS hseq
    FROM tg JOIN race_calendar c USING (championship, season)
    WHERE c.status = 'completed' AND c.race_seq < tg.tseq)
SELECT p.target AS race_id, p.hist AS history_race_id, f.driver_id, f.avg_lap_s, q.team AS current_team
FROM pairs p JOIN sfeat f ON f.race_id = p.hist
LEFT JOIN quali q ON q.race_id = p.target AND q.driver_id = f.driver_id
