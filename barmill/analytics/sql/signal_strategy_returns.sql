WITH steps AS (
    SELECT *, coalesce(lag(ma_50 > ma_200) OVER by_date, false) AS held, close / lag(close) OVER by_date AS growth
    FROM ($all_kpis)
    WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
), marked AS (
    SELECT *, held AND NOT lag(held) OVER (PARTITION BY ticker ORDER BY date) AS enters FROM steps
)
SELECT ticker, count(*) AS bars, count(*) FILTER (held) AS bars_held, count(*) FILTER (enters) AS entries,
       coalesce(product(growth) FILTER (held), 1) AS strategy_growth,
       arg_max(close, date) / arg_min(close, date) AS hold_growth
FROM marked
GROUP BY ticker
