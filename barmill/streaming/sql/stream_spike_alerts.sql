WITH known AS (
    SELECT judged.ticker, judged.date, judged.run_date, judged.volume, seen.date AS seen_date,
           arg_max(seen.volume, seen.run_date) AS seen_volume
    FROM silver_bars AS judged
    JOIN silver_bars AS seen
      ON seen.ticker = judged.ticker AND seen.date <= judged.date AND seen.run_date <= judged.run_date
    GROUP BY ALL
), recent AS (
    SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY ticker, date, run_date ORDER BY seen_date DESC) <= 30
), averaged AS (
    SELECT ticker, date, run_date, volume,
           ((2 * sum(seen_volume) + count(*)) // (2 * count(*)))::BIGINT AS avg_volume_30d
    FROM recent
    GROUP BY ALL
)
SELECT *, $volume_ratio AS volume_ratio
FROM averaged
WHERE volume > 2 * avg_volume_30d::HUGEINT
QUALIFY run_date = min(run_date) OVER (PARTITION BY ticker, date)
