WITH c AS (
    SELECT * FROM driver_roster
    QUALIFY row_number() OVER (PARTITION BY driver_id, changed_at ORDER BY change_id DESC) = 1),
m AS (
    SELECT *, row(driver, full_name, driver_number, team, nationality)::VARCHAR AS ident,
           lag(op) OVER w AS op0, lag(row(driver, full_name, driver_number, team, nationality)::VARCHAR) OVER w AS ident0
    FROM c WINDOW w AS (PARTITION BY driver_id ORDER BY changed_at)),
b AS (SELECT * FROM m WHERE op = 'delete' OR op0 IS NULL OR op0 = 'delete' OR ident <> ident0),
p AS (SELECT *, lead(changed_at) OVER (PARTITION BY driver_id ORDER BY changed_at) AS valid_to FROM b)
SELECT driver_id, changed_at AS valid_from, valid_to, driver, full_name, driver_number, team, nationality FROM p WHERE op <> 'delete'
