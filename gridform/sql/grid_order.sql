WITH quali AS (
    SELECT race_id, driver_id, driver, driver_number, full_name, team,
           coalesce(q3_ms, q2_ms, q1_ms)::DOUBLE / 1000 AS qualifying_time_s,
           CASE WHEN isfinite(TRY_CAST(trim(position) AS DOUBLE)) THEN TRY_CAST(trim(position) AS DOUBLE) END
               AS qualifying_position
    FROM (SELECT DISTINCT * FROM qualifying_results)
    WHERE coalesce(q3_ms, q2_ms, q1_ms) IS NOT NULL)
SELECT race_id, driver_id, qualifying_position,
       row_number() OVER (PARTITION BY race_id ORDER BY qualifying_position ASC NULLS LAST, driver_id)::INT
           AS grid_rank
FROM quali
