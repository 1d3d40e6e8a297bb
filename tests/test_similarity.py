"""Test the similarity searches against full NumPy matrices, using small blocks to force many tiles."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barmill import schemas
from barmill.dataset import Dataset
from barmill.similarity import queries, sector_peers
from barmill.similarity.clusters import cluster_profiles
from barmill.similarity.matrices import to_lists
from barmill.similarity.neighbours import find_similar_funds
from barmill.similarity.profiles import Profiles
from tests import by_hand
from tests.building import column, make_dataframe, make_silver_series
from tests.comparing import assert_same_rows, run_sql_definition
from tests.measuring import measure_shuffle_bytes


def as_profiles(spark, matrix: pd.DataFrame) -> Profiles:
    profiles_df = spark.createDataFrame(
        pa.table({"ticker": list(matrix.index), "profile": to_lists(matrix.to_numpy())})
    )
    return Profiles(profiles_df, *matrix.shape)


def random_profiles(copies: list[int]) -> pd.DataFrame:
    """Generate distinct random profiles, repeating profile ``i`` ``copies[i]`` times."""
    matrix = np.random.default_rng(2).normal(size=(len(copies), 60))
    matrix -= matrix.mean(axis=1, keepdims=True)
    matrix = np.repeat(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), copies, axis=0
    )
    return pd.DataFrame(matrix, index=[f"T{i:04}" for i in range(len(matrix))])


@pytest.mark.parametrize(
    "search", [sector_peers.correlated_peers, sector_peers.comovement_groups]
)
def test_search_with_small_blocks_matches_sql_definition(
    spark, sample_dir, monkeypatch, search
):
    monkeypatch.setattr(sector_peers, "TILE_SIZE", 2)
    dataset = Dataset(spark, sample_dir)
    assert_same_rows(
        search(dataset.bars, dataset.funds, block_size=3),
        run_sql_definition(sample_dir, search.__name__),
    )


def test_transitively_correlated_tickers_form_one_group(spark):
    factor_a, factor_b = np.random.default_rng(4).normal(0, 0.01, (2, 200))
    returns_by_ticker = {
        f"T{step}": np.cos(step / 5) * factor_a + np.sin(step / 5) * factor_b
        for step in (3, 0, 5, 1, 4, 2, 9)
    }
    rows = [
        row
        for ticker, returns in returns_by_ticker.items()
        for row in make_silver_series(ticker, np.cumprod(1 + returns))
    ]
    funds_df = make_dataframe(
        spark,
        schemas.FUNDS,
        [{"ticker": ticker, "sector": "S"} for ticker in returns_by_ticker],
    )
    groups_df = sector_peers.comovement_groups(
        make_dataframe(spark, schemas.SILVER, rows), funds_df, block_size=2
    )
    assert column(groups_df, "group_ticker", "ticker") == ["T0"] * 6 + ["T9"]


def test_correlation_of_constant_and_nearly_constant_returns():
    noise = np.random.default_rng(5).normal(size=100)
    constant_on_overlap = np.concatenate([np.full(70, 0.1), noise[70:]])
    returns = np.array(
        [
            constant_on_overlap,
            0.1 + 1e-9 * noise,
            np.where(np.arange(100) < 59, noise, np.nan),
        ]
    )
    peer_returns = np.array([np.where(np.arange(100) < 70, noise, np.nan)])
    correlation, shared_days = sector_peers.shared_day_correlations(
        returns, peer_returns
    )
    assert correlation[:, 0] == pytest.approx([np.nan, 1.0, np.nan], nan_ok=True)
    assert list(shared_days[:, 0]) == [70, 70, 59]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_loadings_match_first_principal_component(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = by_hand.compute_reference_profiles(data_dir)
    loadings = profiles @ np.linalg.svd(profiles)[2][0]
    result = (
        queries.market_factor_loadings(spark, data_dir)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    assert list(result.index) == list(profiles.index)
    assert result["loading"].to_numpy() == pytest.approx(
        loadings * np.sign(loadings.sum()), abs=1e-9
    )
    assert result["explained_share"].to_numpy() == pytest.approx((loadings**2).mean())


def validate_and_compute_recall(result: pd.DataFrame, profiles: pd.DataFrame) -> float:
    """Assert that peer lists are complete, sorted and correctly scored; return recall against the exact top k."""
    correlations = profiles @ profiles.T
    top_k = min(5, len(profiles) - 1)
    hits = []
    assert set(result["ticker"]) == set(profiles.index)
    for ticker, peers in result.sort_values("position").groupby("ticker"):
        expected = correlations[ticker].drop(ticker)
        assert (
            list(peers["position"]) == list(range(1, top_k + 1))
            and peers["peer"].is_unique
        )
        assert peers["correlation"].is_monotonic_decreasing
        assert peers["correlation"].to_numpy() == pytest.approx(
            expected[peers["peer"]].to_numpy(), abs=1e-12
        )
        hits += list(peers["correlation"] >= expected.nlargest(top_k).min() - 1e-9)
    return np.mean(hits)


def test_full_recall_when_searched_cells_exceeds_cell_count(spark, awkward_dir):
    assert (
        validate_and_compute_recall(
            queries.approx_similar_funds(spark, awkward_dir).toPandas(),
            by_hand.compute_reference_profiles(awkward_dir),
        )
        == 1
    )


def test_high_recall_with_many_cells(spark, large_dir):
    profiles = by_hand.compute_reference_profiles(large_dir)
    assert (
        validate_and_compute_recall(
            find_similar_funds(as_profiles(spark, profiles)).toPandas(), profiles
        )
        >= 0.95
    )


def test_high_recall_with_thousands_of_funds(spark):
    rng = np.random.default_rng(9)
    sectors = rng.choice(11, 3000, p=np.arange(1, 12) / 66)
    # Returns combine a market factor and a sector factor; noise accounts for half of the variance.
    matrix = (
        rng.normal(size=250)
        + rng.normal(size=(11, 250))[sectors]
        + 1.4 * rng.normal(size=(3000, 250))
    )
    matrix -= matrix.mean(axis=1, keepdims=True)
    profiles = pd.DataFrame(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).rename(index="T{}".format)
    assert (
        validate_and_compute_recall(
            find_similar_funds(as_profiles(spark, profiles)).toPandas(), profiles
        )
        >= 0.9
    )


@pytest.mark.parametrize(("days", "searched_cells"), [(250, 12), (5, 1)])
def test_full_recall_when_one_sector_spans_most_cells(spark, days, searched_cells):
    rng = np.random.default_rng(10)
    sectors = rng.choice(3, 3000, p=[0.9, 0.05, 0.05])
    # With many days the cells overlap. With few days they are narrow, so most are pruned by their bounds.
    matrix = rng.normal(size=(3, days))[sectors] + 1.4 * rng.normal(size=(3000, days))
    matrix -= matrix.mean(axis=1, keepdims=True)
    profiles = pd.DataFrame(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).rename(index="T{}".format)
    result = find_similar_funds(
        as_profiles(spark, profiles), searched_cells=searched_cells
    ).toPandas()
    assert validate_and_compute_recall(result, profiles) == 1


@pytest.mark.parametrize("copies", [[1, 1, 1], [150] + [1] * 30])
def test_high_recall_with_few_tickers_or_many_duplicate_profiles(spark, copies):
    profiles = random_profiles(copies)
    assert (
        validate_and_compute_recall(
            find_similar_funds(as_profiles(spark, profiles), block_size=32).toPandas(),
            profiles,
        )
        >= 0.95
    )


def test_profiles_are_not_shuffled_once_per_searched_cell(spark):
    # With pure noise, no cell can be pruned.
    profiles = random_profiles([1] * 2500)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_similar_funds(as_profiles(spark, profiles)).collect()
    )
    assert shuffle_bytes < 25 * profiles.to_numpy().nbytes


def test_full_recall_across_block_boundaries(spark):
    profiles = random_profiles([1] * 600)
    result = find_similar_funds(
        as_profiles(spark, profiles), searched_cells=2, block_size=32
    ).toPandas()
    assert validate_and_compute_recall(result, profiles) == 1


def assert_clusters_converged(
    assignments: pd.DataFrame, profiles: pd.DataFrame, num_clusters: int
) -> None:
    assignments = assignments.set_index("ticker").loc[profiles.index]
    centroids = profiles.groupby(assignments["cluster"]).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(num_clusters))
    assert assignments["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(assignments)), assignments["cluster"]], abs=1e-12
    )
    assert (distances.min(axis=1) >= assignments["distance"] - 1e-9).mean() >= 0.99


def test_clusters_converge_with_lower_inertia_than_single_cluster(spark, large_dir):
    profiles = by_hand.compute_reference_profiles(large_dir)
    assignments = queries.fund_clusters(spark, large_dir).toPandas()
    assert_clusters_converged(assignments, profiles, 11)
    assert (
        assignments["distance"].sum()
        <= 0.85 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize("copies", [[1], [5, 1, 9], [400] + [1] * 10])
def test_cluster_count_matches_distinct_profile_count(spark, copies):
    profiles = random_profiles(copies)
    assert_clusters_converged(
        cluster_profiles(as_profiles(spark, profiles)).toPandas(), profiles, len(copies)
    )


def test_empty_clusters_are_reseeded(spark, monkeypatch):
    profiles = random_profiles([3] * 8)
    monkeypatch.setattr(
        "barmill.similarity.clusters.fit_centres", lambda *_, **__: np.zeros((4, 60))
    )
    assert_clusters_converged(
        cluster_profiles(as_profiles(spark, profiles), 4).toPandas(), profiles, 4
    )
