WITH RECURSIVE {decided},
examined AS (SELECT arrival_id AS row_id, * FROM decided WHERE outcome = 'conflict_with_ledger'),
booked AS (SELECT * FROM ledger UNION ALL BY NAME SELECT * FROM decided WHERE outcome = 'added'),
{compared}
SELECT row_id AS arrival_id, * EXCLUDE (row_id) FROM compared
