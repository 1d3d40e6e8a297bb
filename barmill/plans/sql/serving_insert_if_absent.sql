WITH stored AS ($serving_table_refresh), rounded AS (
    SELECT * REPLACE (TRY_CAST(close::VARCHAR AS DECIMAL(38, 18))::DECIMAL(38, 4) AS close,
                      TRY_CAST(daily_return_pct::VARCHAR AS DECIMAL(38, 18))::DECIMAL(38, 4) AS daily_return_pct)
    FROM manual_entries
    WHERE daily_return_pct IS NULL OR isnan(daily_return_pct) OR abs(daily_return_pct) < 10000
), accepted AS (
    SELECT date, ticker, close::DECIMAL(10, 4) AS close,
           daily_return_pct::DECIMAL(8, 4) AS daily_return_pct, ma_signal
    FROM rounded
    WHERE date IS NOT NULL AND length(ticker) <= 10 AND abs(close) < 1000000
      AND coalesce(length(ma_signal) <= 10, true) AND coalesce(abs(daily_return_pct) < 10000, true)
    QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY entry_id) = 1
)
SELECT * FROM stored
UNION ALL BY NAME
SELECT * FROM accepted ANTI JOIN stored USING (date, ticker)
