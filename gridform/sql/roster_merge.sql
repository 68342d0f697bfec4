SELECT driver_id, driver, full_name, driver_number, team, nationality, changed_at, change_id
FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY changed_at DESC, change_id DESC) AS rn
      FROM driver_roster)
WHERE rn = 1 AND op <> 'delete'
