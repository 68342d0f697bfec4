SELECT race_id, driver_id, coalesce(q3_ms, q2_ms, q1_ms)::DOUBLE / 1000 AS chosen_s,
       least(q1_ms, q2_ms, q3_ms)::DOUBLE / 1000 AS fastest_s,
       coalesce(q3_ms, q2_ms, q1_ms) > least(q1_ms, q2_ms, q3_ms) AS not_fastest
FROM (SELECT DISTINCT * FROM qualifying_results)
WHERE coalesce(q3_ms, q2_ms, q1_ms) IS NOT NULL
