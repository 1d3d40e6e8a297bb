-- The Silver rows that `raw` gives.
SELECT date, ticker, open, high, low, close, volume, ingest_ts, run_date
FROM ($typed_rows)
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY run_date, ticker, date
    ORDER BY ingest_ts DESC, close DESC, volume DESC, open DESC, high DESC, low DESC) = 1
