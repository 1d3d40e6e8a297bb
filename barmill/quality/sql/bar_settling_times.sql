-- A bar is settled by its first version from which no later one differs.
WITH versions AS (
    SELECT *, IF(run_date = (SELECT min(run_date) FROM silver_bars), 0, greatest(run_date - date, 0))::INTEGER AS delay,
           NOT EXISTS (
               SELECT 1 FROM silver_bars later
               WHERE (later.ticker, later.date) = (own.ticker, own.date) AND later.run_date > own.run_date
                 AND (later.open, later.high, later.low, later.close, later.volume)
                     IS DISTINCT FROM (own.open, own.high, own.low, own.close, own.volume)
           ) AS is_final
    FROM silver_bars own
), bars AS (
    SELECT min(delay) AS arrival, min(delay) FILTER (is_final) AS settling FROM versions GROUP BY ticker, date
)
SELECT delay_days,
       (SELECT count(*) FROM bars WHERE arrival = delay_days) AS arrived,
       (SELECT count(*) FROM bars WHERE settling = delay_days) AS settled,
       (SELECT avg((arrival <= delay_days)::INTEGER) FROM bars) AS arrived_share,
       (SELECT avg((settling <= delay_days)::INTEGER) FROM bars) AS settled_share
FROM (SELECT arrival AS delay_days FROM bars UNION SELECT settling FROM bars)
