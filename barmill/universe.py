"""Default fund universe, used when no funds table is provided."""

from pyspark.sql import DataFrame, SparkSession

from barmill import schemas

# ETFs tracking the eleven S&P 500 sectors, keyed by ticker.
SECTOR_FUNDS = {
    "XLK": "Technology",
    "XLF": "Financials",
    "XLE": "Energy",
    "XLV": "Health Care",
    "XLI": "Industrials",
    "XLP": "Consumer Staples",
    "XLY": "Consumer Discretionary",
    "XLB": "Materials",
    "XLRE": "Real Estate",
    "XLU": "Utilities",
    "XLC": "Communication Services",
}


def sector_funds(spark: SparkSession) -> DataFrame:
    """Return the sector ETFs as a funds DataFrame with null names and listing dates."""
    rows = [
        {"ticker": ticker, "sector": sector} for ticker, sector in SECTOR_FUNDS.items()
    ]
    return spark.createDataFrame(rows, schemas.FUNDS)
