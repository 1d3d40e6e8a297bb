"""Pandas reference implementations of bars, returns and profiles, for results that cannot be expressed in SQL."""

from datetime import timedelta

import numpy as np
import pandas as pd


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def bars(data_dir: str) -> pd.DataFrame:
    silver_df = table(data_dir, "silver_bars").sort_values(
        ["ticker", "date", "run_date"]
    )
    latest_df = silver_df.drop_duplicates(["ticker", "date"], keep="last").reset_index(
        drop=True
    )
    previous_close = latest_df.groupby("ticker")["close"].shift()
    return latest_df.assign(
        bar_return=(latest_df["close"] - previous_close) / previous_close
    )


def compute_reference_profiles(data_dir: str) -> pd.DataFrame:
    """Return the trailing year's ticker-by-trading-day return matrix, with each row mean-centred and L2-normalised."""
    returns = bars(data_dir).pivot(index="ticker", columns="date", values="bar_return")
    as_of_date = returns.columns.max()
    calendar = table(data_dir, "market_days")
    trading_days = calendar["date"][
        calendar["is_open"]
        & calendar["date"].between(as_of_date - timedelta(365), as_of_date)
    ]
    returns = returns.reindex(columns=sorted(trading_days))
    filled = returns[returns.count(axis=1) >= 60].fillna(0.0)
    non_constant = filled[filled.nunique(axis=1) > 1]
    centred = non_constant.sub(non_constant.mean(axis=1), axis=0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)
