SELECT position,
       CASE WHEN isfinite(TRY_CAST(trim(position) AS DOUBLE)) THEN TRY_CAST(trim(position) AS DOUBLE) END
           AS finish_position,
       count(*) AS rows
FROM race_classification GROUP BY position
