WITH calls AS (
    SELECT *, regexp_split_to_array(regexp_replace(error, '[0-9]+', '#', 'g'), '\s*\n\s*') AS parts,
           bool_or(error IS NULL) OVER pair AS answered,
           bool_or(error IS NULL AND len(data_lines) > 0) OVER pair AS has_data
    FROM ($response_lines)
    WINDOW pair AS (PARTITION BY ticker, run_date)
)
SELECT array_to_string(list_filter(parts, lambda line, place: list_position(parts, line) = place), ' / ') AS pattern,
       count(*) AS failures,
       count(DISTINCT ticker) AS tickers,
       min(run_date) AS first_run,
       max(run_date) AS last_run,
       count(DISTINCT (ticker, run_date)) FILTER (has_data) AS recovered,
       count(DISTINCT (ticker, run_date)) FILTER (answered AND NOT has_data) AS empty,
       count(DISTINCT (ticker, run_date)) FILTER (NOT answered) AS lost
FROM calls
WHERE error IS NOT NULL
GROUP BY pattern
