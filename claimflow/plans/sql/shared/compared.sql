-- compared: every row of examined beside the latest row of booked with its key.
latest AS (
    SELECT * FROM booked
    QUALIFY row_number() OVER (
        PARTITION BY contract_source_system, contract_source_system_id, nse_id
        ORDER BY batch_no DESC, source_system_id DESC NULLS LAST, transaction_type DESC NULLS LAST,
                 transaction_direction DESC NULLS LAST, conformed_value DESC NULLS LAST,
                 business_date DESC NULLS LAST, creation_date DESC NULLS LAST) = 1
),
compared AS (
    SELECT e.row_id, e.contract_source_system_id, e.nse_id, e.conformed_value,
           l.conformed_value AS stored_value, l.batch_no AS stored_batch_no,
           CASE WHEN l.batch_no IS NOT NULL THEN concat_ws(',',
               CASE WHEN e.source_system_id IS DISTINCT FROM l.source_system_id THEN 'source_system_id' END,
               CASE WHEN e.transaction_type IS DISTINCT FROM l.transaction_type THEN 'transaction_type' END,
               CASE WHEN e.transaction_direction IS DISTINCT FROM l.transaction_direction THEN 'transaction_direction' END,
               CASE WHEN e.conformed_value IS DISTINCT FROM l.conformed_value THEN 'conformed_value' END,
               CASE WHEN e.business_date IS DISTINCT FROM l.business_date THEN 'business_date' END,
               CASE WHEN e.creation_date IS DISTINCT FROM l.creation_date THEN 'creation_date' END)
           END AS differing_columns
    FROM examined AS e LEFT JOIN latest AS l USING (contract_source_system, contract_source_system_id, nse_id)
)
