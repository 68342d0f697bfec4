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
quali AS (
    SELECT race_id, driver_id, driver, driver_number, full_name, team,
           coalesce(q3_ms, q2_ms, q1_ms)::DOUBLE / 1000 AS qualifying_time_s,
           CASE WHEN isfinite(TRY_CAST(trim(position) AS DOUBLE)) THEN TRY_CAST(trim(position) AS DOUBLE) END
               AS qualifying_position
    FROM (SELECT DISTINCT * FROM qualifying_results)
    WHERE coalesce(q3_ms, q2_ms, q1_ms) IS NOT NULL),
lfeat AS (
    SELECT d.race_id, d.driver_id, d.avg_lap_s, d.lap_std_s, d.lap_var_s, d.total_laps, d.tire_deg_s,
           d.avg_stint_pace_s, d.mean_sector1_s, d.mean_sector2_s, d.mean_sector3_s,
           r.full_name, r.driver_number, r.team, r.finish_position
    FROM drs d LEFT JOIN res r USING (race_id, driver_id)),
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
tstr AS (
    SELECT p.target AS race_id, f.team, avg(avg_lap_s) AS team_avg_lap_s,
           avg(avg_stint_pace_s) AS team_avg_stint_pace_s, avg(finish_position) AS team_avg_finish_pos,
           min(finish_position) AS team_best_finish_pos, sum(total_laps)::BIGINT AS team_total_laps,
           count(DISTINCT p.hist) AS team_race_count
    FROM pairs p JOIN lfeat f ON f.race_id = p.hist
    WHERE f.team IS NOT NULL
    GROUP BY p.target, f.team),
entr AS (
    SELECT q.race_id, q.driver_id, q.driver, q.qualifying_time_s, q.qualifying_position,
           coalesce(q.team, d.team) AS team, coalesce(q.full_name, d.full_name) AS full_name,
           coalesce(q.driver_number, d.driver_number) AS driver_number,
           d.season_avg_lap_s, d.season_lap_std_s, d.season_lap_var_s, d.season_tire_deg_s,
           d.season_avg_stint_pace_s, d.season_mean_sector1_s, d.season_mean_sector2_s,
           d.season_mean_sector3_s, d.season_total_laps, d.avg_finish_position, tg.tcircuit
    FROM quali q JOIN tg ON tg.target = q.race_id
    LEFT JOIN dform d ON d.race_id = q.race_id AND d.driver_id = q.driver_id),
rng AS (
    SELECT min(energy_pct) AS e0, max(energy_pct) AS e1, min(full_throttle_pct) AS f0,
           max(full_throttle_pct) AS f1, min(throttle_recovery_ratio) AS r0,
           max(throttle_recovery_ratio) AS r1, min(recovery_index) AS i0, max(recovery_index) AS i1
    FROM circuits),
norms AS (
    SELECT c.race_id,
           CASE WHEN e1 = e0 THEN 0.5 ELSE (t.energy_pct - e0) / (e1 - e0) END AS energy_norm,
           CASE WHEN f1 = f0 THEN 0.5 ELSE (t.full_throttle_pct - f0) / (f1 - f0) END AS full_throttle_norm,
           CASE WHEN r1 = r0 THEN 0.5 ELSE (t.throttle_recovery_ratio - r0) / (r1 - r0) END AS ratio_norm,
           CASE WHEN i1 = i0 THEN 0.5 ELSE (t.recovery_index - i0) / (i1 - i0) END AS recovery_index_norm
    FROM race_calendar c LEFT JOIN circuits t USING (circuit_id) CROSS JOIN rng),
pset AS (
    SELECT e.race_id, e.driver_id, e.driver, e.full_name, e.team, e.qualifying_time_s,
           e.qualifying_position, e.season_avg_lap_s, e.season_lap_std_s, e.season_lap_var_s,
           e.season_tire_deg_s, e.season_avg_stint_pace_s, e.season_mean_sector1_s,
           e.season_mean_sector2_s, e.season_mean_sector3_s, e.season_total_laps,
           e.avg_finish_position, s.team_avg_lap_s, s.team_avg_stint_pace_s, s.team_avg_finish_pos,
           n.energy_norm, n.full_throttle_norm, n.ratio_norm, n.recovery_index_norm
    FROM entr e LEFT JOIN tstr s ON s.race_id = e.race_id AND s.team = e.team
    LEFT JOIN norms n ON n.race_id = e.race_id),
scaled AS (
    SELECT *,
           CASE WHEN max(qualifying_time_s::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(qualifying_time_s::DOUBLE) OVER (PARTITION BY race_id) - min(qualifying_time_s::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(qualifying_time_s::DOUBLE, avg(qualifying_time_s::DOUBLE) OVER (PARTITION BY race_id)) - min(qualifying_time_s::DOUBLE) OVER (PARTITION BY race_id)) / (max(qualifying_time_s::DOUBLE) OVER (PARTITION BY race_id) - min(qualifying_time_s::DOUBLE) OVER (PARTITION BY race_id)) END AS r_qualifying_time_s,
           CASE WHEN max(qualifying_position::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(qualifying_position::DOUBLE) OVER (PARTITION BY race_id) - min(qualifying_position::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(qualifying_position::DOUBLE, avg(qualifying_position::DOUBLE) OVER (PARTITION BY race_id)) - min(qualifying_position::DOUBLE) OVER (PARTITION BY race_id)) / (max(qualifying_position::DOUBLE) OVER (PARTITION BY race_id) - min(qualifying_position::DOUBLE) OVER (PARTITION BY race_id)) END AS r_qualifying_position,
           CASE WHEN max(season_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(season_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(season_avg_lap_s::DOUBLE, avg(season_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id)) - min(season_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id)) / (max(season_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id)) END AS r_season_avg_lap_s,
           CASE WHEN max(season_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(season_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(season_avg_stint_pace_s::DOUBLE, avg(season_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id)) - min(season_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id)) / (max(season_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id)) END AS r_season_avg_stint_pace_s,
           CASE WHEN max(avg_finish_position::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(avg_finish_position::DOUBLE) OVER (PARTITION BY race_id) - min(avg_finish_position::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(avg_finish_position::DOUBLE, avg(avg_finish_position::DOUBLE) OVER (PARTITION BY race_id)) - min(avg_finish_position::DOUBLE) OVER (PARTITION BY race_id)) / (max(avg_finish_position::DOUBLE) OVER (PARTITION BY race_id) - min(avg_finish_position::DOUBLE) OVER (PARTITION BY race_id)) END AS r_avg_finish_position,
           CASE WHEN max(team_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(team_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id) - min(team_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(team_avg_lap_s::DOUBLE, avg(team_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id)) - min(team_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id)) / (max(team_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id) - min(team_avg_lap_s::DOUBLE) OVER (PARTITION BY race_id)) END AS r_team_avg_lap_s,
           CASE WHEN max(team_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(team_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id) - min(team_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(team_avg_stint_pace_s::DOUBLE, avg(team_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id)) - min(team_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id)) / (max(team_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id) - min(team_avg_stint_pace_s::DOUBLE) OVER (PARTITION BY race_id)) END AS r_team_avg_stint_pace_s,
           CASE WHEN max(team_avg_finish_pos::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(team_avg_finish_pos::DOUBLE) OVER (PARTITION BY race_id) - min(team_avg_finish_pos::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(team_avg_finish_pos::DOUBLE, avg(team_avg_finish_pos::DOUBLE) OVER (PARTITION BY race_id)) - min(team_avg_finish_pos::DOUBLE) OVER (PARTITION BY race_id)) / (max(team_avg_finish_pos::DOUBLE) OVER (PARTITION BY race_id) - min(team_avg_finish_pos::DOUBLE) OVER (PARTITION BY race_id)) END AS r_team_avg_finish_pos,
           CASE WHEN max(season_tire_deg_s::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(season_tire_deg_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_tire_deg_s::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(season_tire_deg_s::DOUBLE, avg(season_tire_deg_s::DOUBLE) OVER (PARTITION BY race_id)) - min(season_tire_deg_s::DOUBLE) OVER (PARTITION BY race_id)) / (max(season_tire_deg_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_tire_deg_s::DOUBLE) OVER (PARTITION BY race_id)) END AS r_season_tire_deg_s,
           CASE WHEN max(season_lap_std_s::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(season_lap_std_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_lap_std_s::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(season_lap_std_s::DOUBLE, avg(season_lap_std_s::DOUBLE) OVER (PARTITION BY race_id)) - min(season_lap_std_s::DOUBLE) OVER (PARTITION BY race_id)) / (max(season_lap_std_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_lap_std_s::DOUBLE) OVER (PARTITION BY race_id)) END AS r_season_lap_std_s,
           CASE WHEN max(season_lap_var_s::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(season_lap_var_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_lap_var_s::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(season_lap_var_s::DOUBLE, avg(season_lap_var_s::DOUBLE) OVER (PARTITION BY race_id)) - min(season_lap_var_s::DOUBLE) OVER (PARTITION BY race_id)) / (max(season_lap_var_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_lap_var_s::DOUBLE) OVER (PARTITION BY race_id)) END AS r_season_lap_var_s,
           CASE WHEN max(season_total_laps::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(season_total_laps::DOUBLE) OVER (PARTITION BY race_id) - min(season_total_laps::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(season_total_laps::DOUBLE, avg(season_total_laps::DOUBLE) OVER (PARTITION BY race_id)) - min(season_total_laps::DOUBLE) OVER (PARTITION BY race_id)) / (max(season_total_laps::DOUBLE) OVER (PARTITION BY race_id) - min(season_total_laps::DOUBLE) OVER (PARTITION BY race_id)) END AS r_season_total_laps,
           CASE WHEN max(season_mean_sector1_s::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(season_mean_sector1_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_mean_sector1_s::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(season_mean_sector1_s::DOUBLE, avg(season_mean_sector1_s::DOUBLE) OVER (PARTITION BY race_id)) - min(season_mean_sector1_s::DOUBLE) OVER (PARTITION BY race_id)) / (max(season_mean_sector1_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_mean_sector1_s::DOUBLE) OVER (PARTITION BY race_id)) END AS r_season_mean_sector1_s,
           CASE WHEN max(season_mean_sector2_s::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(season_mean_sector2_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_mean_sector2_s::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(season_mean_sector2_s::DOUBLE, avg(season_mean_sector2_s::DOUBLE) OVER (PARTITION BY race_id)) - min(season_mean_sector2_s::DOUBLE) OVER (PARTITION BY race_id)) / (max(season_mean_sector2_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_mean_sector2_s::DOUBLE) OVER (PARTITION BY race_id)) END AS r_season_mean_sector2_s,
           CASE WHEN max(season_mean_sector3_s::DOUBLE) OVER (PARTITION BY race_id) IS NULL OR max(season_mean_sector3_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_mean_sector3_s::DOUBLE) OVER (PARTITION BY race_id) < 1e-9 THEN 0.5
                ELSE 1 - (coalesce(season_mean_sector3_s::DOUBLE, avg(season_mean_sector3_s::DOUBLE) OVER (PARTITION BY race_id)) - min(season_mean_sector3_s::DOUBLE) OVER (PARTITION BY race_id)) / (max(season_mean_sector3_s::DOUBLE) OVER (PARTITION BY race_id) - min(season_mean_sector3_s::DOUBLE) OVER (PARTITION BY race_id)) END AS r_season_mean_sector3_s
    FROM pset),
comp AS (
    SELECT *,
           0.65 * r_qualifying_time_s + 0.35 * r_qualifying_position AS qualifying_score,
           0.45 * r_season_avg_lap_s + 0.35 * r_season_avg_stint_pace_s + 0.20 * r_avg_finish_position
               AS driver_form_score,
           r_team_avg_lap_s AS team_pace_score,
           0.45 * r_team_avg_lap_s + 0.25 * r_team_avg_stint_pace_s + 0.30 * r_team_avg_finish_pos
               AS team_strength_score,
           r_season_lap_std_s AS consistency_score,
           0.45 * r_season_tire_deg_s + 0.30 * r_season_lap_std_s + 0.25 * r_season_lap_var_s
               AS race_management_score,
           r_season_total_laps AS reliability_score,
           0.30 * r_season_mean_sector1_s + 0.40 * r_season_mean_sector2_s + 0.30 * r_season_mean_sector3_s
               AS driver_track_fit_score
    FROM scaled),
imp AS (
    SELECT *,
           energy_norm * (0.55 * team_strength_score + 0.45 * driver_form_score) AS energy_demand_impact,
           full_throttle_norm * (0.70 * team_pace_score + 0.30 * qualifying_score) AS throttle_demand_impact,
           (1 - recovery_index_norm) * (0.60 * race_management_score + 0.40 * reliability_score)
               AS recovery_demand_impact,
           (1 - ratio_norm) * (0.55 * driver_track_fit_score + 0.45 * consistency_score)
               AS balance_demand_impact
    FROM comp),
adj AS (
    SELECT *, 0.30 * energy_demand_impact + 0.30 * throttle_demand_impact
              + 0.20 * recovery_demand_impact + 0.20 * balance_demand_impact AS track_adjusted_score
    FROM imp),
hyb AS (
    SELECT *, 0.32 * qualifying_score + 0.24 * team_strength_score + 0.19 * driver_form_score
              + 0.08 * race_management_score + 0.04 * reliability_score + 0.13 * track_adjusted_score
              AS final_hybrid_score
    FROM adj),
thr AS (
    SELECT race_id,
           round(quantile_cont(team_strength_score, 0.5), 9) AS team_median,
           round(quantile_cont(team_strength_score, 0.65), 9) AS team_q65,
           round(quantile_cont(driver_form_score, 0.5), 9) AS driver_median,
           round(quantile_cont(driver_form_score, 0.65), 9) AS driver_q65
    FROM hyb GROUP BY race_id),
pen AS (
    SELECT h.*,
           (CASE WHEN round(team_strength_score, 9) < team_median AND qualifying_position > 8
                 THEN 0.035 ELSE 0 END
            + CASE WHEN round(team_strength_score, 9) < team_median
                        AND round(driver_form_score, 9) < driver_median THEN 0.020 ELSE 0 END
            - CASE WHEN qualifying_position <= 4 AND round(team_strength_score, 9) >= team_q65
                        AND round(driver_form_score, 9) >= driver_q65 THEN 0.015 ELSE 0 END)::DOUBLE
               AS guardrail_penalty
    FROM hyb h JOIN thr USING (race_id)),
ranked AS (
    SELECT *, final_hybrid_score - guardrail_penalty AS adjusted_race_score,
           row_number() OVER (PARTITION BY race_id ORDER BY
               round(final_hybrid_score - guardrail_penalty, 9) DESC NULLS LAST,
               qualifying_position ASC NULLS LAST, qualifying_time_s ASC NULLS LAST, driver_id) AS predicted_position
    FROM pen)
