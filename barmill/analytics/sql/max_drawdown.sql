WITH bars AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak, (peak - close) / peak * 100 AS depth
    FROM ($current_bars)
), trough AS (
    SELECT ticker, peak, depth, CASE WHEN depth > 0 THEN date END AS trough_date
    FROM bars
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY depth DESC, date) = 1
)
SELECT ticker, depth AS max_drawdown_pct,
       (SELECT max(date) FROM bars WHERE ticker = trough.ticker AND date < trough_date AND close = trough.peak)
           AS peak_date,
       trough_date,
       (SELECT min(date) FROM bars WHERE ticker = trough.ticker AND date > trough_date AND close >= trough.peak)
           AS recovery_date
FROM trough
