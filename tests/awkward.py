"""A small test dataset dense in edge cases. All data is synthetic, including the corrupted text."""

import math
import random
from datetime import date, datetime, timedelta

from barmill import schemas
from barmill.analytics.queries import DEFAULT_BENCHMARK
from tests.building import START, make_silver_row, day, make_bronze_row, make_response

LAST_DAY_OFFSET = (date(2024, 2, 29) - START).days
EDGE_CASE_TICKERS = [
    "007",
    "A/B=C",
    "pad ",
    "pad",
    "PAD",
    "%41",
    "_{x,y}*",
    "ÜBER\U0001f600",
    "ELEVENCHARS",
    "",
]

_PRICES = [
    *(
        None,
        "",
        " ",
        "NaN",
        "nan",
        "inf",
        "-Infinity",
        "1e999",
        "n/a",
        "—",
        "1,5",
        "0x1p3",
        "7d",
        "1_0",
        "٣",
    ),
    *(
        "0",
        "-0.0",
        "-3",
        "-0.5",
        " 12.5 ",
        "+4",
        ".5",
        "6.",
        "1.5e2",
        "2E-1",
        "\t9",
        "9\n",
        'said "busy",\r\nlater',
    ),
]
_VOLUMES = [
    *_PRICES,
    "1e30",
    "9223372036854775807",
    "9223372036854775808",
    "9007199254740993.9",
]
_DATES = [
    None,
    "",
    "date",
    "2024-02-30",
    "2024-2-5",
    "2024",
    "02/28/2024",
    "2024-02-28x",
    " 2024-02-28 ",
]
_DATES += [
    "2024-02-28T23:00:00-05:00",
    "2024-02-28 junk\nmore",
    "2099-01-01",
    "0000-01-01",
]
_TIMESTAMPS = [
    None,
    "",
    "2024-0",
    "2024-02-28 10:00:00",
    "2024-02-28T25:00:00",
    "2024-03-10T02:30:00.5",
]
_DIRTY_VALUES_BY_COLUMN = {
    "date": _DATES,
    "close": _PRICES,
    "volume": _VOLUMES,
    "ingest_ts": _TIMESTAMPS,
}
_RESPONSE_BODIES = [
    None,
    "",
    "\r\n\n",
    "Date,Close,Volume\n",
    "Date,Close,Volume\n,T,T\n",
    "<p>resting</p>",
    "<p>resting</p>\n<p>still</p>",
    "Date,Open,High,Low,Close,Volume\n{day},1,3,0.5,{close},70\n",
    "\nVOLUME,CLOSE,DATE\r\n,T,T\r\n5,{close},{day}\r\n\r\n5,{close},{day}\r\n,1,2023-05-02",
    "Date,Close,close,Venue,Venue,,Volume\n{day},{close},0,a,b,c,9\n2023-12-01,{close}\n2023-11-01,{close},,,,,8,9",
    'date, close,Close,Volume,Open\n {day} ,1," x,\\,#\n{day},2,{close},3,4\r',
    "ÄDATE,date,volume,close\nx,{day},1e3,{close}",
]


def _is_trading_day(offset: int) -> bool:
    return day(offset).weekday() < 5 and offset % 53 != 7


def _generate_price_history(
    rng: random.Random,
    ticker: str,
    daily_returns: dict[int, float],
    price: float,
    decimals: int,
) -> list[dict]:
    """Generate a price history with missing, late-arriving and corrected bars. Most are loaded in ten-day batches."""
    rows = []
    for offset, daily_return in daily_returns.items():
        price *= 1 + daily_return
        close = max(round(price, decimals), 0.001)
        volume = rng.randrange(80, 120) * rng.choice([1] * 9 + [4])
        price_choices = [close * 1.01, close * 0.98] * 9 + [None, 0.0, math.nan, -1.0]
        prices = {name: rng.choice(price_choices) for name in ("open", "high", "low")}
        scheduled_run = (
            offset
            if offset > LAST_DAY_OFFSET - 5 or offset % 10 == 0
            else min(offset - offset % 10 + 10, LAST_DAY_OFFSET)
        )
        delays = rng.choice([[0]] * 30 + [[], [40], [320], [0, 10], [0, 50, 500]])
        for revision, run in enumerate(
            sorted({min(scheduled_run + delay, LAST_DAY_OFFSET) for delay in delays})
        ):
            row = make_silver_row(
                ticker,
                offset,
                close * (1 + revision / 1000),
                volume * (1 + revision),
                run,
                **prices,
            )
            rows.append(row | {"ingest_ts": rng.choice(_TIMESTAMPS)})
    return rows


def _generate_silver_rows(rng: random.Random) -> list[dict]:
    day_offsets = [
        offset
        for offset in range(LAST_DAY_OFFSET + 1)
        if _is_trading_day(offset) or offset % 97 == 5
    ]
    market_returns = {offset: rng.gauss(0, 0.02) for offset in day_offsets}

    def generate_correlated_returns(
        noise_std: float, span: slice = slice(None)
    ) -> dict[int, float]:
        return {
            offset: market_returns[offset] + rng.gauss(0, noise_std)
            for offset in day_offsets[span]
        }

    rows = [
        make_silver_row(DEFAULT_BENCHMARK, offset, 50, run=100)
        for offset in day_offsets[:65]
    ]
    rows += _generate_price_history(
        rng, DEFAULT_BENCHMARK, generate_correlated_returns(0, slice(65, None)), 50, 4
    )
    for ticker in EDGE_CASE_TICKERS:
        rows += _generate_price_history(
            rng,
            ticker,
            generate_correlated_returns(
                0.02, slice(rng.randrange(200), rng.choice([None, None, 280]))
            ),
            8,
            3,
        )
    for ticker in ("TWIN1", "TWIN2", "TWIN3"):
        rows += _generate_price_history(
            rng, ticker, generate_correlated_returns(0.001), 30, 9
        )
    rows += _generate_price_history(
        rng, "DEAR", generate_correlated_returns(0.01), 990_000, 5
    )
    rows += _generate_price_history(
        rng, "YOUNG", generate_correlated_returns(0.01, slice(-20, None)), 2, 2
    )
    rows += [
        make_silver_row(
            "FLAT", offset, 0.1, int(offset == day_offsets[-3]), run=LAST_DAY_OFFSET - 1
        )
        for offset in day_offsets[:-1]
    ]
    rows += [
        make_silver_row(
            "BUSY", offset, 999_999.99995, 2**63 - 1 - offset, run=LAST_DAY_OFFSET
        )
        for offset in day_offsets[-40:]
    ]
    rows += [
        make_silver_row("HALT", offset, 1 + offset % 7, run=LAST_DAY_OFFSET - 2)
        for offset in (0, 1, 30, 364, 365, 366, 394)
    ]
    rows += [
        make_silver_row(
            "JUMP", offset, 500.0 if offset == 200 else 2 + offset % 5 / 100, run=300
        )
        for offset in day_offsets[:200]
    ]
    return [
        *rows,
        make_silver_row("ONE", 17, run=20),
        make_silver_row("AHEAD", LAST_DAY_OFFSET, run=LAST_DAY_OFFSET - 3),
        make_silver_row("AHEAD", LAST_DAY_OFFSET - 1, 3, run=10),
    ]


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows = []
    for run in (
        LAST_DAY_OFFSET - 2,
        LAST_DAY_OFFSET - 1,
        LAST_DAY_OFFSET,
        LAST_DAY_OFFSET + 1,
        LAST_DAY_OFFSET + 4,
        LAST_DAY_OFFSET + 10,
        LAST_DAY_OFFSET + 33,
    ):
        for ticker in [*EDGE_CASE_TICKERS, None, " "] * 4:
            row = make_bronze_row(
                ticker,
                run - rng.choice([0, 0, 0, 1, 40, -1]),
                str(rng.randrange(7, 10)),
                run,
            )
            row |= {name: rng.choice(_PRICES) for name in ("open", "high", "low")}
            dirty_column, dirty_values = rng.choice(
                list(_DIRTY_VALUES_BY_COLUMN.items())
            )
            rows += [row | {dirty_column: rng.choice(dirty_values)}] * rng.choice(
                [1, 1, 2]
            )
    for offset in (LAST_DAY_OFFSET + 1, LAST_DAY_OFFSET + 10):
        for _ in range(300):
            ingest_ts = datetime.fromisoformat(f"{day(offset)}T01:40:00") + timedelta(
                seconds=rng.randrange(600) * 7.5
            )
            quote = {
                "close": rng.choice(["50"] * 6 + ["51"]),
                "volume": rng.choice(["0"] + ["5"] * 9),
            }
            rows.append(
                make_bronze_row(
                    DEFAULT_BENCHMARK, offset, ingest_ts=ingest_ts.isoformat(), **quote
                )
            )
    return [
        *rows,
        make_bronze_row("007", LAST_DAY_OFFSET - 3, "-1"),
        make_bronze_row("007", LAST_DAY_OFFSET + 2, None),
        {"run_date": day(LAST_DAY_OFFSET + 3)},
    ]


def _responses(rng: random.Random) -> list[dict]:
    responses = []
    for offset in (
        LAST_DAY_OFFSET - 1,
        LAST_DAY_OFFSET,
        LAST_DAY_OFFSET + 1,
        LAST_DAY_OFFSET + 10,
    ):
        for ticker in [*EDGE_CASE_TICKERS, "STRAY"] * 6:
            body_template = rng.choice(_RESPONSE_BODIES)
            fetch_time = datetime.fromisoformat(f"{day(offset)}T02:00:00") + timedelta(
                minutes=5 * rng.randrange(12)
            )
            overrides = {
                "attempt": rng.choice([1, 1, 2, 3]),
                "fetched_at": fetch_time
                + timedelta(microseconds=rng.choice([0, 0, 1, 120_000])),
                "error": rng.choice([None, None, "", "timed out\nagain"]),
            }
            body = body_template and body_template.format(
                day=day(offset), close=rng.randrange(5, 12)
            )
            responses.append(make_response(0, ticker, offset, body, **overrides))
    responses += [
        make_response(0, "STRAY", LAST_DAY_OFFSET + 4, _RESPONSE_BODIES[7]),
        make_response(0, "007", LAST_DAY_OFFSET - 2, "Date\nnonsense"),
    ]
    return [
        response | {"fetch_id": fetch_id}
        for response, fetch_id in zip(
            responses, rng.sample(range(9999), len(responses))
        )
    ]


def _funds(rng: random.Random) -> list[dict]:
    sectors = {
        ticker: rng.choice(["Salt, Tar", "Éclair", "Éclair"])
        for ticker in EDGE_CASE_TICKERS
        if ticker != "pad"
    }
    sectors |= dict.fromkeys(
        ["TWIN1", "TWIN2", "TWIN3", "YOUNG", "JUMP", "NOBARS"], "Salt, Tar"
    )
    sectors |= {
        "FLAT": "Still",
        "DEAR": "unassigned",
        "ONE": "Lone",
        "HALT": None,
        DEFAULT_BENCHMARK: None,
    }
    date_choices = [
        None,
        None,
        None,
        day(LAST_DAY_OFFSET - 1),
        day(LAST_DAY_OFFSET),
        day(LAST_DAY_OFFSET + 5),
    ]
    return [
        {
            "ticker": ticker,
            "sector": sector,
            "listed_on": rng.choice(date_choices),
            "delisted_on": rng.choice(date_choices),
        }
        for ticker, sector in sectors.items()
    ]


def _generate_random_rows(
    rng: random.Random, num_rows: int, id_column: str, **choices: list
) -> list[dict]:
    ids = rng.sample(range(10 * num_rows), num_rows)
    return [
        {
            id_column: row_id,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for row_id in ids
    ]


def _generate_gold_and_serving_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Generate Gold rows at the serving schema's limits, and a serving table with missing, extra and modified rows."""
    metric_values = [
        2.5,
        -0.0,
        0.0,
        1.23455,
        1.2346,
        None,
        math.nan,
        9999.99994,
    ] * 5 + [-9999.99995, math.inf]
    choices = {
        name: metric_values
        for name in schemas.GOLD.columns
        if name.endswith(("_pct", "_50", "_200"))
    } | {
        "close": [7.00005, 7.0001, 7.0, 999_999.99994] * 3 + [999_999.99995],
        "volume": [0, 5, 2**40],
        "avg_volume_30d": [None, 0, 8, 8],
        "ma_signal": [None, "bullish", "BULLISH", "bullish "],
        "volume_spike": [None, False, True, True],
    }
    gold_rows, serving_rows = [], []
    for ticker in [*EDGE_CASE_TICKERS, "HALT", "ONE"]:
        for age_days in (0, 1, 30, 31, 90, 91, 223, 366, 367):
            row = {
                "ticker": ticker,
                "date": day(LAST_DAY_OFFSET - age_days),
                **{name: rng.choice(choices[name]) for name in choices},
            }
            overrides = {
                name: rng.choice(choices[name]) for name in rng.sample(list(choices), 2)
            }
            gold_rows += [row] * (rng.random() < 0.9)
            serving_rows += [row | overrides] * (rng.random() < 0.75)
    return {"stored_gold": gold_rows, "stored_serving": serving_rows}


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    date_choices = [
        None,
        day(-9),
        day(100),
        day(200),
        day(201),
        day(LAST_DAY_OFFSET),
        day(LAST_DAY_OFFSET + 1),
    ]
    amounts = [
        None,
        math.nan,
        math.inf,
        -2.00005,
        1.23455,
        9999.99994,
        9999.99995,
        999_999.99994,
        -999_999.99995,
    ]
    return {
        "silver_bars": _generate_silver_rows(rng),
        "bronze_bars": _generate_bronze_rows(rng),
        "provider_responses": _responses(rng),
        "funds": _funds(rng),
        "market_days": [
            {"date": day(n), "is_open": _is_trading_day(n)}
            for n in range(3, LAST_DAY_OFFSET + 20)
            if n % 41
        ],
        "fund_actions": _generate_random_rows(
            rng,
            120,
            "action_id",
            ticker=["007", "pad", "JUMP", "TWIN1", "NOBARS"],
            ex_date=date_choices,
            kind=["split", "dividend", "Split"],
            price_factor=[0.5, 0.99, 0.97, 3.0, None, 0.0, -1.0, math.nan, math.inf],
        ),
        "manual_entries": _generate_random_rows(
            rng,
            200,
            "entry_id",
            date=date_choices,
            ticker=[None, *EDGE_CASE_TICKERS],
            close=amounts,
            daily_return_pct=amounts,
            ma_signal=[None, "BULLISH", "ten chars ", "eleven char"],
        ),
        "chart_requests": _generate_random_rows(
            rng,
            40,
            "request_id",
            tickers=[
                None,
                [],
                [None],
                ["007", "007", None],
                ["pad", "nobody"],
                ["", "HALT", "ONE"],
            ],
            start_date=date_choices,
            end_date=date_choices,
        ),
        **_generate_gold_and_serving_tables(rng),
    }
