-- What the declared serving table accepts of the Silver rows in `history`.
WITH declared AS (
    SELECT date, ticker,
           TRY_CAST(gold.close::VARCHAR::DECIMAL(38, 18) AS DECIMAL(38, 4)) AS close,
           daily_return_pct, monthly_return_pct, ma_50, ma_200, ma_signal, avg_volume_30d, volume_spike,
           CASE WHEN NOT isnan(high_low_range_pct) THEN high_low_range_pct END AS high_low_range_pct,
           CASE WHEN regexp_full_match(ingest_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN TRY_CAST(ingest_ts[:26] AS TIMESTAMP) END AS ingest_ts
    FROM ($history_kpis) AS gold JOIN ($latest_versions) USING (ticker, date)
    WHERE date <= (SELECT max(run_date) FROM history)
)
SELECT * REPLACE (close::DECIMAL(10, 4) AS close,
                  daily_return_pct::DECIMAL(8, 4) AS daily_return_pct,
                  monthly_return_pct::DECIMAL(8, 4) AS monthly_return_pct,
                  ma_50::DECIMAL(10, 4) AS ma_50,
                  ma_200::DECIMAL(10, 4) AS ma_200,
                  high_low_range_pct::DECIMAL(8, 4) AS high_low_range_pct)
FROM declared
WHERE length(ticker) <= 10
  AND greatest(close, ma_50, ma_200) < 1000000
  AND greatest(0, abs(daily_return_pct), abs(monthly_return_pct), abs(high_low_range_pct)) < 10000
