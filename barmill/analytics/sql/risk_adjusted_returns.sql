WITH moves AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous, (close - previous) / previous AS move
    FROM ($adjusted_bars)
)
SELECT ticker, year(date)::INTEGER AS year, count(*) AS returns,
       (product(1 + move) - 1) * 100 AS return_pct,
       stddev_samp(move) * sqrt(252) * 100 AS volatility_pct,
       avg(move) * sqrt(252) / nullif(stddev_samp(move), 0) AS sharpe_ratio,
       avg(move) * sqrt(252) / sqrt(sum(move * move) FILTER (move < 0) / count(*)) AS sortino_ratio
FROM moves
WHERE move IS NOT NULL
GROUP BY ALL
