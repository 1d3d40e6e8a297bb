WITH month_ends AS (
    SELECT *, date_trunc('month', date)::DATE AS month
    FROM ($all_kpis)
    QUALIFY date = max(date) OVER (PARTITION BY ticker, month)
), tenths AS (
    SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY month ORDER BY monthly_return_pct, ticker) - 1)
                  // count(*) OVER (PARTITION BY month) AS decile
    FROM month_ends
    WHERE monthly_return_pct IS NOT NULL
)
SELECT now.month, decile::INTEGER AS decile, count(*) AS tickers,
       min(now.monthly_return_pct) AS lowest_pct, max(now.monthly_return_pct) AS highest_pct,
       count(later.close) AS followed, median((later.close - now.close) / now.close * 100) AS median_next_pct
FROM tenths AS now
LEFT JOIN month_ends AS later ON later.ticker = now.ticker AND later.month = now.month + INTERVAL 1 MONTH
GROUP BY ALL
