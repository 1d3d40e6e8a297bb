WITH kept AS (
    SELECT request_id, stored_serving.*, (SELECT max(date) FROM stored_serving) AS today
    FROM chart_requests JOIN stored_serving ON list_contains(tickers, ticker)
    WHERE (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
), drawn AS (
    SELECT request_id, 'latest_prices' AS chart, date, ticker, close, daily_return_pct, ma_signal,
           row_number() OVER (PARTITION BY request_id ORDER BY ticker) AS position
    FROM kept WHERE date = today
    UNION ALL BY NAME
    SELECT request_id, 'signal_summary' AS chart, date, ticker, ma_signal, close, ma_50, ma_200,
           row_number() OVER (PARTITION BY request_id ORDER BY ticker) AS position
    FROM kept WHERE date = today
    UNION ALL BY NAME
    SELECT request_id, 'monthly_return_ranking' AS chart, date, ticker, monthly_return_pct,
           row_number() OVER (PARTITION BY request_id ORDER BY monthly_return_pct DESC NULLS FIRST, ticker) AS position
    FROM kept WHERE date = today
    UNION ALL BY NAME
    SELECT request_id, 'price_history' AS chart, date, ticker, close, ma_50, ma_200,
           row_number() OVER (PARTITION BY request_id ORDER BY ticker, date) AS position
    FROM kept WHERE date >= today - INTERVAL 1 YEAR
    UNION ALL BY NAME
    SELECT request_id, 'return_heatmap' AS chart, date, ticker, daily_return_pct,
           row_number() OVER (PARTITION BY request_id ORDER BY date, ticker) AS position
    FROM kept WHERE date >= today - 30
    UNION ALL BY NAME
    SELECT request_id, 'intraday_range_history' AS chart, date, ticker, high_low_range_pct,
           row_number() OVER (PARTITION BY request_id ORDER BY ticker, date) AS position
    FROM kept WHERE date >= today - 90
    UNION ALL BY NAME
    SELECT request_id, 'volume_spike_alerts' AS chart, date, ticker, volume, avg_volume_30d, volume_spike,
           $volume_ratio AS volume_ratio,
           row_number() OVER (PARTITION BY request_id ORDER BY date DESC, volume_ratio DESC NULLS FIRST, ticker)
               AS position
    FROM kept WHERE volume_spike AND date >= today - 30
)
SELECT request_id, chart, position, date, ticker, close, daily_return_pct, monthly_return_pct, ma_50, ma_200, ma_signal,
       volume, avg_volume_30d, volume_ratio, volume_spike, high_low_range_pct
FROM drawn
