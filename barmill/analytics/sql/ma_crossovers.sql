SELECT ticker, date, CASE ma_signal WHEN 'bullish' THEN 'golden' ELSE 'death' END AS kind, close, ma_50, ma_200
FROM ($all_kpis)
QUALIFY nullif(ma_signal, 'neutral')
     <> lag(nullif(ma_signal, 'neutral') IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date)
