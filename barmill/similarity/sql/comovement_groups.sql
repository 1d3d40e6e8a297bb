WITH RECURSIVE links AS (
    SELECT ticker, peer FROM ($sector_pair_correlations) WHERE correlation >= 0.95
), reach(ticker, sector, reached) AS (
    SELECT ticker, sector, ticker FROM funds WHERE sector IS NOT NULL AND ticker IN (SELECT ticker FROM silver_bars)
    UNION
    SELECT reach.ticker, sector, peer FROM reach JOIN links ON links.ticker = reached
)
SELECT ticker, sector, min(reached) AS group_ticker, count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reach
GROUP BY ticker, sector
