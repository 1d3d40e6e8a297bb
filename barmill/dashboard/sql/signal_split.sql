SELECT ma_signal, count(*) AS tickers, count(*) / sum(count(*)) OVER () AS share
FROM ($signal_summary) GROUP BY ma_signal
