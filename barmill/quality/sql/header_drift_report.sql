WITH headers AS (
    SELECT run_date,
           translate(lines[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS header,
           count(*) AS responses, count(DISTINCT ticker) AS tickers
    FROM ($response_lines)
    WHERE error IS NULL AND len(lines) > 0
    GROUP BY ALL
), named AS (
    SELECT *, string_split(header, ',') AS names, ['date', 'open', 'high', 'low', 'close', 'volume'] AS expected
    FROM headers
), placed AS (
    SELECT *, [list_position(names, name) FOR name IN expected IF list_contains(names, name)] AS places FROM named
)
SELECT run_date, header, responses, tickers,
       coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(names, name)], ','), '')
           AS missing_columns,
       coalesce(array_to_string([name FOR name IN names IF NOT list_contains(expected, name)], ','), '')
           AS extra_columns,
       places <> list_sort(places) AS reordered
FROM placed
