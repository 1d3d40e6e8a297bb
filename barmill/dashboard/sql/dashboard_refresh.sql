WITH charts(chart, since, spikes_only) AS (VALUES
    ('latest_prices', $today, false),
    ('price_history', ($today - INTERVAL 12 MONTH)::DATE, false),
    ('return_heatmap', $today - 30, false),
    ('volume_spike_alerts', $today - 30, true),
    ('monthly_return_ranking', $today, false),
    ('intraday_range_history', $today - 90, false),
    ('signal_summary', $today, false))
SELECT chart, count(ticker) AS row_count, count(DISTINCT ticker) AS tickers,
       min(date) AS first_date, max(date) AS last_date
FROM charts LEFT JOIN ($all_kpis) ON date >= since AND (volume_spike OR NOT spikes_only)
GROUP BY chart
