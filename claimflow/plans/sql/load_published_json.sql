WITH {published}
SELECT * FROM published
