-- Gold for the Silver rows in `history`. A double is rounded by way of its shortest decimal text.
WITH framed AS (
    SELECT *,
           lag(close) OVER by_date AS day_base,
           lag(close, 30) OVER by_date AS month_base,
           row_number() OVER by_date AS bar,
           sum(millionths) OVER (by_date ROWS 49 PRECEDING) AS sum_50,
           sum(millionths) OVER (by_date ROWS 199 PRECEDING) AS sum_200,
           sum(volume) OVER (by_date ROWS 29 PRECEDING) AS sum_30
    FROM (SELECT *, (close::VARCHAR::DECIMAL(28, 6) * 1000000)::HUGEINT AS millionths FROM ($latest_versions))
    WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
), ranged AS (
    SELECT *, (high - low) / nullif(low, 0) * 100 AS range_pct FROM framed
)
SELECT date, ticker, open, high, low, close, volume,
       ((close - day_base) / day_base * 100)::VARCHAR::DECIMAL(38, 18)::DECIMAL(38, 4)::DOUBLE AS daily_return_pct,
       ((close - month_base) / month_base * 100)::VARCHAR::DECIMAL(38, 18)::DECIMAL(38, 4)::DOUBLE
           AS monthly_return_pct,
       ((sum_50 + 5000 * least(bar, 50)) // (10000 * least(bar, 50))) / 100 AS ma_50,
       ((sum_200 + 5000 * least(bar, 200)) // (10000 * least(bar, 200))) / 100 AS ma_200,
       CASE WHEN ma_50 > ma_200 THEN 'bullish' WHEN ma_50 < ma_200 THEN 'bearish' ELSE 'neutral' END AS ma_signal,
       ((2 * sum_30 + least(bar, 30)) // (2 * least(bar, 30)))::BIGINT AS avg_volume_30d,
       volume > 2 * avg_volume_30d::HUGEINT AS volume_spike,
       CASE WHEN isfinite(range_pct) THEN range_pct::VARCHAR::DECIMAL(38, 18)::DECIMAL(38, 4)::DOUBLE
            ELSE range_pct END AS high_low_range_pct
FROM ranged
