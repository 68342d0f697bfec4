WITH quali AS (
    SELECT race_id, driver_id, driver, team,
           coalesce(q3_ms, q2_ms, q1_ms)::DOUBLE / 1000 AS qualifying_time_s,
           CASE WHEN isfinite(TRY_CAST(trim(position) AS DOUBLE)) THEN TRY_CAST(trim(position) AS DOUBLE) END
               AS qualifying_position
    FROM (SELECT DISTINCT * FROM qualifying_results)
    WHERE coalesce(q3_ms, q2_ms, q1_ms) IS NOT NULL),
fastest AS (SELECT race_id, min(qualifying_time_s) AS fastest_time_s FROM quali GROUP BY race_id)
SELECT q.race_id, q.driver_id, q.driver, q.team, q.qualifying_position, q.qualifying_time_s, f.fastest_time_s,
       q.qualifying_time_s - f.fastest_time_s AS gap_s,
       100.0 * (q.qualifying_time_s - f.fastest_time_s) / f.fastest_time_s AS gap_pct
FROM quali q JOIN fastest f USING (race_id)
