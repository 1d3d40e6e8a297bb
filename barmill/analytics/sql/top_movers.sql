SELECT date, CASE WHEN daily_return_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return_pct) DESC, ticker))::INTEGER AS position,
       ticker, close, daily_return_pct
FROM ($all_kpis)
WHERE daily_return_pct <> 0
QUALIFY position <= 10
