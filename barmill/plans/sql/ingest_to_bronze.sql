WITH answers AS (
    SELECT *, string_split(lower(lines[1]), ',') AS names
    FROM ($response_lines)
    WHERE error IS NULL AND len(data_lines) > 0 AND ticker IN (SELECT ticker FROM funds)
    QUALIFY row_number() OVER (PARTITION BY ticker, run_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
), split_lines AS (
    SELECT *, string_split(unnest(data_lines), ',') AS fields FROM answers
)
SELECT ticker, run_date,
       nullif(fields[list_position(names, 'date')], '') AS date,
       nullif(fields[list_position(names, 'open')], '') AS open,
       nullif(fields[list_position(names, 'high')], '') AS high,
       nullif(fields[list_position(names, 'low')], '') AS low,
       nullif(fields[list_position(names, 'close')], '') AS close,
       nullif(fields[list_position(names, 'volume')], '') AS volume,
       replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ingest_ts
FROM split_lines
