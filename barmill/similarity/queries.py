"""Entry points for running similarity queries on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from barmill.dataset import Dataset
from barmill.similarity import clusters, factor, neighbours, sector_peers
from barmill.similarity.profiles import Profiles, year_profiles


def _load_last_year_profiles(spark: SparkSession, data_dir: str) -> Profiles:
    dataset = Dataset(spark, data_dir)
    return year_profiles(dataset.bars, dataset.calendar, dataset.latest_day)


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's five most correlated peers within its sector.

    Correlations use the dates on which both funds have a return and require at least 60 such dates. The search
    is exact, and the peers can be used to cross-check a suspect price.
    """
    dataset = Dataset(spark, data_dir)
    return sector_peers.correlated_peers(dataset.bars, dataset.funds)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated funds within each sector.

    Groups are the connected components of the graph linking funds with a correlation of at least 0.95. Each is
    named after its first ticker. Holding several funds from one group provides no diversification.
    """
    dataset = Dataset(spark, data_dir)
    return sector_peers.comovement_groups(dataset.bars, dataset.funds)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's exposure to the trailing year's common market factor.

    The factor is the first principal component of the standardized daily returns, so no benchmark is needed.
    ``loading`` is the ticker's correlation with the factor.
    """
    return factor.factor_loadings(_load_last_year_profiles(spark, data_dir))


def approx_similar_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five nearest neighbours by trailing-year return correlation.

    The search is exact and covers the whole market. A ticker is compared with the funds in its twelve
    top-ranked clusters, then with those in every other cluster that could still contain a better match.
    """
    return neighbours.find_similar_funds(_load_last_year_profiles(spark, data_dir))


def fund_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into eleven clusters using only trailing-year returns.

    The clusters serve as a cross-check on the assigned sectors. A large ``distance`` from the cluster mean
    indicates an outlier that fits no cluster well.
    """
    return clusters.cluster_profiles(_load_last_year_profiles(spark, data_dir))
