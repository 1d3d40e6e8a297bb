WITH original AS (
    WITH history AS (SELECT * FROM silver_bars QUALIFY run_date = min(run_date) OVER (PARTITION BY ticker, date))
    SELECT * FROM ($history_kpis)
)
SELECT ticker,
       count(*) FILTER (a.close <> b.close OR a.volume <> b.volume) AS restated_bars,
       min(date) FILTER (a.close <> b.close OR a.volume <> b.volume) AS first_restated,
       count(*) FILTER (a.daily_return_pct IS DISTINCT FROM b.daily_return_pct
                        OR a.monthly_return_pct IS DISTINCT FROM b.monthly_return_pct) AS returns_changed,
       count(*) FILTER (a.ma_50 <> b.ma_50 OR a.ma_200 <> b.ma_200) AS averages_changed,
       count(*) FILTER (a.ma_signal <> b.ma_signal) AS signals_changed,
       count(*) FILTER (a.volume_spike <> b.volume_spike) AS spikes_changed
FROM original AS a JOIN ($all_kpis) AS b USING (ticker, date)
GROUP BY ticker
HAVING restated_bars > 0
