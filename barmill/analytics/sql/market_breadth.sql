WITH days AS (
    SELECT date, count(*) AS tickers,
           count(*) FILTER (close > previous) AS advancers,
           count(*) FILTER (close < previous) AS decliners,
           count(*) FILTER (close > ma_200) AS above_ma_200,
           count(*) FILTER (ma_50 > ma_200) AS bullish,
           count(*) FILTER (ma_50 < ma_200) AS bearish,
           count(*) FILTER (volume_spike) AS spikes
    FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM ($all_kpis))
    GROUP BY date
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line FROM days
