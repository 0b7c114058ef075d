SELECT DISTINCT * EXCLUDE (arrival_id, batch_no, delivery_id, received_at) FROM claim_batches
