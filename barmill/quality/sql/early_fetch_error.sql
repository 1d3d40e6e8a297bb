WITH fetches AS (
    SELECT DISTINCT ticker, date, fetch_time, close, volume FROM ($valid_bronze) WHERE fetch_time::DATE = date
), judged AS (
    SELECT *, first(close) OVER last_first AS final_close, first(volume) OVER last_first AS final_volume
    FROM fetches
    WINDOW last_first AS (PARTITION BY ticker, date ORDER BY fetch_time DESC, close DESC, volume DESC)
)
SELECT hour(fetch_time)::INTEGER AS hour, count(*) AS fetches,
       count(*) FILTER (close <> final_close OR volume <> final_volume) AS unfinished,
       avg(abs(close - final_close) / final_close * 100) AS mean_close_error_pct,
       avg(volume / final_volume) FILTER (final_volume > 0) AS mean_volume_share
FROM judged
GROUP BY ALL
