WITH RECURSIVE {decided}
SELECT batch_no, count(*) AS claim_rows, count(*) FILTER (outcome = 'unmatched') AS unmatched_rows,
       count(*) FILTER (outcome = 'added') AS added_rows,
       coalesce(sum(amount) FILTER (outcome = 'added'), 0)::DECIMAL(26, 5) AS added_value
FROM decided GROUP BY batch_no
