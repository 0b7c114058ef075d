WITH {counted_claims}
SELECT contract_source_system, count(*) AS claim_rows, sum(id_matches)::BIGINT AS id_pairs, sum(matches)::BIGINT AS key_pairs,
       count(*) FILTER (matches > 0) AS matched_rows, count(*) FILTER (matches = 0) AS unmatched_rows
FROM counted_claims GROUP BY ALL
