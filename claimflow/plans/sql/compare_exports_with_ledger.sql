WITH {published},
examined AS (SELECT line_id AS row_id, * FROM published WHERE status = 'ok'),
booked AS (SELECT * FROM ledger),
{compared}
SELECT row_id AS line_id, * EXCLUDE (row_id),
       CASE WHEN differing_columns IS NULL THEN 'not_stored' WHEN differing_columns = '' THEN 'same' ELSE 'differs' END
           AS finding
FROM compared
