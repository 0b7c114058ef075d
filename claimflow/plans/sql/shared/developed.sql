developed AS (
    SELECT amount, year(date_of_loss)::INTEGER AS loss_year, year(timezone('UTC', creation_date))::INTEGER AS entry_year
    FROM claims WHERE entry_year >= loss_year
)
