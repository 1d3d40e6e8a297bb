-- The rows of `raw` with their Silver types, their text as `verbatim`, and the first rule they break.
WITH numerals AS (
    SELECT raw AS verbatim,
           CASE WHEN regexp_full_match(trim(COLUMNS('^(open|high|low|close|volume)$$'), ' '),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
                THEN trim(COLUMNS('^(open|high|low|close|volume)$$'), ' ') END
    FROM raw
), typed AS (
    SELECT CASE WHEN regexp_full_match(verbatim.date, '(?s) *\d{4}-\d\d-\d\d([ T].*)?')
                 AND trim(verbatim.date) NOT LIKE '0000%'
                THEN TRY_CAST(trim(verbatim.date)[:10] AS DATE) END AS date,
           nullif(verbatim.ticker, '') AS ticker,
           CASE WHEN NOT isinf(TRY_CAST(COLUMNS('^(open|high|low|close)$$') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('^(open|high|low|close)$$') AS DOUBLE) END,
           CASE WHEN volume ILIKE '%e%' THEN TRY_CAST(trunc(TRY_CAST(volume AS DOUBLE)) AS BIGINT)
                ELSE TRY_CAST(regexp_replace(volume, '^([+-]?)(\d*)\.\d*', '\10\2') AS BIGINT) END AS volume,
           nullif(verbatim.ingest_ts, '') AS ingest_ts,
           verbatim.run_date AS run_date,
           CASE WHEN regexp_full_match(verbatim.ingest_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN TRY_CAST(verbatim.ingest_ts[:26] AS TIMESTAMP) END AS fetch_time,
           verbatim
    FROM numerals
)
SELECT *, CASE WHEN date IS NULL THEN 'missing_date'
               WHEN ticker IS NULL THEN 'missing_ticker'
               WHEN close IS NULL OR isnan(close) THEN 'missing_close'
               WHEN volume IS NULL THEN 'missing_volume'
               WHEN close <= 0 THEN 'bad_close'
               WHEN volume < 0 THEN 'bad_volume' END AS reason
FROM typed
