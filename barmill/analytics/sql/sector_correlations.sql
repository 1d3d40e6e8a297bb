WITH days AS ($sector_returns)
SELECT year(date)::INTEGER AS year, a.sector AS sector_a, b.sector AS sector_b, count(*) AS days,
       CASE WHEN count(DISTINCT a.mean_return) > 1 AND count(DISTINCT b.mean_return) > 1
            THEN corr(a.mean_return, b.mean_return) END AS correlation
FROM days AS a JOIN days AS b USING (date)
WHERE a.sector < b.sector
GROUP BY ALL
