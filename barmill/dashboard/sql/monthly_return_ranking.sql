SELECT ticker, monthly_return_pct,
       row_number() OVER (ORDER BY monthly_return_pct DESC NULLS FIRST, ticker) AS position
FROM ($all_kpis) WHERE date = $today
