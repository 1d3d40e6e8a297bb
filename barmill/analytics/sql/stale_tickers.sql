WITH last_bars AS (
    SELECT ticker, max(date) AS last_date, arg_max(close, date) AS last_close FROM ($current_bars) GROUP BY ticker
)
SELECT ticker, sector, last_date, last_close,
       CASE WHEN last_date IS NOT NULL
            THEN (SELECT count(*) FROM market_days WHERE is_open AND date > last_date AND date <= $today) END
           AS open_days_missed
FROM funds LEFT JOIN last_bars USING (ticker)
WHERE coalesce(listed_on, $today) <= $today AND coalesce(delisted_on, $today) >= $today
  AND last_date IS DISTINCT FROM $today
