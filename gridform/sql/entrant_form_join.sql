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
    FROM drs d LEFT JOIN res r USING (race_id, driver_id)),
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
    WHERE c.status = 'completed' AND c.race_seq < tg.tseq),
dform AS (
    SELECT p.target AS race_id, f.driver_id,
           avg(avg_lap_s) AS season_avg_lap_s, avg(lap_std_s) AS season_lap_std_s,
           avg(lap_var_s) AS season_lap_var_s, avg(tire_deg_s) AS season_tire_deg_s,
           avg(avg_stint_pace_s) AS season_avg_stint_pace_s,
           avg(mean_sector1_s) AS season_mean_sector1_s, avg(mean_sector2_s) AS season_mean_sector2_s,
           avg(mean_sector3_s) AS season_mean_sector3_s, sum(total_laps)::BIGINT AS season_total_laps,
           count(DISTINCT p.hist) AS races_used,
           avg(finish_position) AS avg_finish_position, min(finish_position) AS best_finish_position,
           arg_max(full_name, hseq) FILTER (WHERE full_name IS NOT NULL) AS full_name,
           arg_max(driver_number, hseq) FILTER (WHERE driver_number IS NOT NULL) AS driver_number,
           arg_max(team, hseq) FILTER (WHERE team IS NOT NULL) AS team
    FROM pairs p JOIN lfeat f ON f.race_id = p.hist
    GROUP BY p.target, f.driver_id),
entr AS (
    SELECT q.race_id, q.driver_id, q.driver, q.qualifying_time_s, q.qualifying_position,
           coalesce(q.team, d.team) AS team, coalesce(q.full_name, d.full_name) AS full_name,
           coalesce(q.driver_number, d.driver_number) AS driver_number,
           d.season_avg_lap_s, d.season_lap_std_s, d.season_lap_var_s, d.season_tire_deg_s,
           d.season_avg_stint_pace_s, d.season_mean_sector1_s, d.season_mean_sector2_s,
           d.season_mean_sector3_s, d.season_total_laps, d.avg_finish_position, tg.tcircuit
    FROM quali q JOIN tg ON tg.target = q.race_id
    LEFT JOIN dform d ON d.race_id = q.race_id AND d.driver_id = q.driver_id)
SELECT race_id, driver_id, qualifying_time_s, qualifying_position, season_avg_lap_s, season_total_laps,
       avg_finish_position FROM entr
