-- after common/field_scores.sql
, r AS (SELECT *, coalesce(printf('%.4f', round(round(adjusted_race_score, 9), 4)), 'NA') AS s FROM ranked)
SELECT race_id, 'podium' AS section, predicted_position::INT AS position,
       CASE predicted_position WHEN 1 THEN '🥇' WHEN 2 THEN '🥈' ELSE '🥉' END || ' P' || predicted_position
       || ': ' || coalesce(driver, 'NA') || ' | ' || coalesce(full_name, 'NA') || ' | ' || coalesce(team, 'NA')
       || ' | Score: ' || s AS line
FROM r WHERE predicted_position <= 3
UNION ALL
SELECT race_id, 'top10', predicted_position::INT,
       printf('%2d. %-3s | %-24s | %-18s | Q Pos: %2s | Score: %s', predicted_position, coalesce(driver, 'NA'),
              coalesce(full_name, 'NA'), coalesce(team, 'NA'),
              coalesce(printf('%2d', qualifying_position::INT), 'NA'), s)
FROM r WHERE predicted_position <= 10
UNION ALL
SELECT race_id, 'full', predicted_position::INT,
       printf('%2d. %-3s | %-24s | %-18s | Score: %s', predicted_position, coalesce(driver, 'NA'),
              coalesce(full_name, 'NA'), coalesce(team, 'NA'), s)
FROM r
