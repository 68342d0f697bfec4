WITH cur AS (
    SELECT *, lap_start + to_microseconds(lap_time_ms * 1000) AS lap_end FROM lap_timings WHERE driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap_number ORDER BY received_at DESC, lap_id DESC) = 1),
ld AS (SELECT race_id, driver_id, max(lap_number) AS top FROM cur GROUP BY ALL),
rd AS (SELECT DISTINCT race_id, driver_id FROM race_classification),
done AS (SELECT race_id FROM race_calendar WHERE status = 'completed'),
v AS (
    SELECT race_id, 'unknown_race' AS rule, 1 AS n
    FROM (SELECT race_id FROM cur UNION SELECT race_id FROM race_classification UNION SELECT race_id FROM qualifying_results)
    WHERE race_id NOT IN (SELECT race_id FROM race_calendar)
    UNION ALL SELECT race_id, 'lap_without_result', count(*) FROM ld ANTI JOIN rd USING (race_id, driver_id) SEMI JOIN done USING (race_id) GROUP BY ALL
    UNION ALL SELECT race_id, 'result_without_lap', count(*) FROM rd ANTI JOIN ld USING (race_id, driver_id) GROUP BY ALL
    UNION ALL SELECT race_id, 'no_track_status', 1 FROM done ANTI JOIN track_status USING (race_id)
    UNION ALL SELECT race_id, 'pit_outside_laps', count(*) FROM (SELECT DISTINCT * FROM pit_visits) p
        WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.race_id = p.race_id AND c.driver_id = p.driver_id
                          AND p.pit_in_at >= c.lap_start AND p.pit_in_at < c.lap_end) GROUP BY ALL
    UNION ALL SELECT race_id, 'missing_lap', count(*) FROM (SELECT race_id, driver_id, unnest(range(1, top + 1)) AS lap_number FROM ld)
        ANTI JOIN cur USING (race_id, driver_id, lap_number) GROUP BY ALL
    UNION ALL SELECT race_id, 'sector_sum', count(*) FROM cur WHERE sector1_ms + sector2_ms + sector3_ms <> lap_time_ms GROUP BY ALL
    UNION ALL SELECT c.race_id, 'team_conflict', count(DISTINCT c.driver_id) FROM cur c JOIN race_classification r USING (race_id, driver_id)
        WHERE lower(trim(c.team)) <> lower(trim(r.team)) GROUP BY ALL)
SELECT race_id, rule, n AS violations FROM v
