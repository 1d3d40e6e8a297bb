WITH fetches AS (
    SELECT * FROM ($valid_bronze)
    WHERE fetch_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date, fetch_time ORDER BY close DESC, volume DESC) = 1
), starts AS (
    SELECT * FROM fetches
    WINDOW by_time AS (PARTITION BY ticker, date ORDER BY fetch_time)
    QUALIFY close IS DISTINCT FROM lag(close) OVER by_time OR volume IS DISTINCT FROM lag(volume) OVER by_time
)
SELECT ticker, date, row_number() OVER by_time AS version, close, volume,
       fetch_time AS valid_from, lead(fetch_time) OVER by_time AS valid_to
FROM starts
WINDOW by_time AS (PARTITION BY ticker, date ORDER BY fetch_time)
