WITH sides AS (
    SELECT 'gold' AS side, * FROM stored_gold UNION ALL BY NAME SELECT 'serving' AS side, * FROM stored_serving
), loaded AS (
    SELECT side, date, ticker, close AS stored_close, volume, ma_signal, avg_volume_30d, volume_spike,
           coalesce(TRY_CAST(COLUMNS('^close|^ma_\d|_pct')::VARCHAR AS DECIMAL(38, 18))::DECIMAL(38, 4)::DOUBLE,
                    nullif(COLUMNS('^close|^ma_\d|_pct'), 'NaN'::DOUBLE))
    FROM sides
), compared AS (
    SELECT date, ticker, g.stored_close AS gold_close, s.stored_close AS serving_close,
           concat_ws(',',
               IF(g.close IS DISTINCT FROM s.close, 'close', NULL),
               IF(g.volume IS DISTINCT FROM s.volume, 'volume', NULL),
               IF(g.daily_return_pct IS DISTINCT FROM s.daily_return_pct, 'daily_return_pct', NULL),
               IF(g.monthly_return_pct IS DISTINCT FROM s.monthly_return_pct, 'monthly_return_pct', NULL),
               IF(g.ma_50 IS DISTINCT FROM s.ma_50, 'ma_50', NULL),
               IF(g.ma_200 IS DISTINCT FROM s.ma_200, 'ma_200', NULL),
               IF(g.ma_signal IS DISTINCT FROM s.ma_signal, 'ma_signal', NULL),
               IF(g.avg_volume_30d IS DISTINCT FROM s.avg_volume_30d, 'avg_volume_30d', NULL),
               IF(g.volume_spike IS DISTINCT FROM s.volume_spike, 'volume_spike', NULL),
               IF(g.high_low_range_pct IS DISTINCT FROM s.high_low_range_pct, 'high_low_range_pct', NULL)
           ) AS unequal,
           CASE WHEN g.side IS NULL THEN 'extra'
                WHEN s.side IS NOT NULL THEN IF(unequal = '', NULL, 'different')
                WHEN length(ticker) > 10 OR greatest(abs(g.close), abs(g.ma_50), abs(g.ma_200)) >= 1e6
                  OR greatest(abs(g.daily_return_pct), abs(g.monthly_return_pct), abs(g.high_low_range_pct)) >= 1e4
                THEN 'refused'
                ELSE 'missing' END AS status
    FROM (FROM loaded WHERE side = 'gold') g FULL JOIN (FROM loaded WHERE side = 'serving') s USING (date, ticker)
)
SELECT date, ticker, status, IF(status = 'different', unequal, NULL) AS differing_columns, gold_close, serving_close
FROM compared
WHERE status IS NOT NULL
