SELECT request_id, ticker, date, close, ma_50, ma_200
FROM (SELECT DISTINCT request_id, start_date, end_date, unnest(tickers) AS ticker FROM chart_requests)
JOIN ($all_kpis) USING (ticker)
WHERE (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
