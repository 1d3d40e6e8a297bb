SELECT date, ticker, volume, avg_volume_30d, $volume_ratio AS volume_ratio, volume_spike,
       row_number() OVER (ORDER BY date DESC, volume_ratio DESC NULLS FIRST, ticker) AS position
FROM ($all_kpis) WHERE volume_spike AND date >= $today - 30
