WITH closes AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS close
    FROM ($current_bars)
    GROUP BY ALL
), medians AS (
    SELECT sector, now.month, count(*) AS tickers,
           median((now.close - base.close) / base.close * 100) AS median_return_pct
    FROM closes AS now
    JOIN closes AS base ON base.ticker = now.ticker AND base.month = now.month - INTERVAL 1 MONTH
    JOIN funds ON funds.ticker = now.ticker AND sector IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY month ORDER BY median_return_pct DESC, sector))::INTEGER AS position
    FROM medians
)
SELECT now.*, base.position AS previous_position
FROM ranked AS now
LEFT JOIN ranked AS base ON base.sector = now.sector AND base.month = now.month - INTERVAL 1 MONTH
