WITH cells AS (
    SELECT run_date,
           unnest(['date', 'open', 'high', 'low', 'close', 'volume']) AS column_name,
           unnest([verbatim.date, verbatim.open, verbatim.high, verbatim.low, verbatim.close, verbatim.volume])
               AS text,
           unnest([epoch(date), open, high, low, close, volume::DOUBLE]) AS value
    FROM ($typed_bronze)
)
SELECT run_date, column_name,
       count(*) FILTER (coalesce(text, '') = '') AS missing,
       count(*) FILTER (text <> '' AND value IS NULL) AS unreadable,
       count(*) FILTER (isnan(value)) AS not_a_number,
       count(*) FILTER (NOT isnan(value)) AS readable,
       min(value) FILTER (NOT isnan(value) AND column_name <> 'date') AS min_value,
       max(value) FILTER (NOT isnan(value) AND column_name <> 'date') AS max_value
FROM cells
GROUP BY ALL
