SELECT ticker, date, $volume_ratio AS volume_ratio,
       (lead(close, 1) OVER by_date - close) / close * 100 AS after_1_pct,
       (lead(close, 5) OVER by_date - close) / close * 100 AS after_5_pct,
       (lead(close, 30) OVER by_date - close) / close * 100 AS after_30_pct
FROM ($all_kpis)
WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
QUALIFY volume_spike
