-- Current rows of code QRX (ignoring case and trailing spaces) on its 30 latest dates.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
),
rows AS (SELECT * FROM cur WHERE lower(rtrim(country_id, ' ')) = 'qrx'),
days AS (SELECT DISTINCT date FROM rows ORDER BY date DESC LIMIT 30)
SELECT value, date FROM rows WHERE date IN (SELECT date FROM days)
