-- Every rate fact projected on code, value and date, duplicates included.
SELECT country_id, value, date FROM fx_rates
