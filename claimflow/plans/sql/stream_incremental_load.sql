WITH RECURSIVE {decided}
SELECT arrival_id, batch_no, outcome FROM decided
