SELECT verbatim.ticker, run_date, verbatim.date, verbatim.open, verbatim.high, verbatim.low,
       verbatim.close, verbatim.volume, verbatim.ingest_ts, reason
FROM ($typed_bronze)
WHERE reason IS NOT NULL
