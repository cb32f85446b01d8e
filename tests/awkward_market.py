"""A small, fully synthetic market dataset that makes edge cases common in tests.

Coarse price steps produce frequent ties and rounding midpoints. Series have long gaps and invalid
prices, source data is deliberately malformed, and orders are skewed toward one account.
"""

import math
import random
from datetime import date, datetime, time, timedelta

from barmill.sources import tables as names
from tests.builders import LAST_DAY, account, weekdays

DAYS = [
    day for day in weekdays(215) if day not in (date(2025, 5, 1), date(2025, 6, 24))
]
FEED_DAYS = [*DAYS[-170::9], *(LAST_DAY + timedelta(n) for n in (-3, 0, 1, 3, 4))]
BUY_DATES = [None, *(LAST_DAY - timedelta(n) for n in (0, 1, 9, 199, 200))]
SYMBOL_TEMPLATES = (
    "600{}.SH 688{}.SH 300{}.SZ 301{}.SZ 002{}.SZ 920{}.BJ 920{} XQ.123{}".split()
)
MALFORMED_NUMBERS = (
    *(
        "",
        "N/A",
        "inf",
        "NaN",
        "1e999",
        "1d",
        "0x1p3",
        "1,5",
        "1.2.3",
        "--",
        "5元",
        ".",
    ),
    *("-1", "0", " 7.5 ", "+.5", "3.", "1.25e+01", "1.005", "0.125", "2.675", "2.5"),
)
MALFORMED_DATES = ("2025-02-30", "2025-6-2", "", "2025-06-30T00", "2025")
HEADERS = {
    "plain.csv": "tradedate,symbol,high,low,open,close,adjclose,volume,amount",
    "a b+c%20.csv": "symbol,remark,close,open,low,high,tradedate",
    "year=2025/june.csv": "tradedate,symbol,high,low,open,close,volume,remark",
    "_no_low.csv": "tradedate,symbol,high,open,close",
    "007": "amount,adjclose,tradedate,symbol,high,low,open,close",
    "行情.csv": "line_seq,tradedate,symbol,high,low,open,close",
}


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    bars = _generate_bars(rng)
    codes = [f"sh.60100{n}" for n in range(8)]
    return {
        names.BARS: bars,
        names.CALENDAR: [{"cal_date": day} for day in [*DAYS[60:], *FEED_DAYS[-2:]]],
        names.FEED: _generate_feed(rng, bars),
        names.CSV_LINES: _generate_csv_lines(rng, bars),
        names.LEGACY_BARS: _generate_legacy_rows(rng),
        names.MASTER: [
            {
                "code": code,
                "sec_type": "1",
                "status": rng.choice(["1", "1", "1", "0", " 1", None]),
            }
            for code in codes[1:] * 2
        ],
        names.FETCHED: _generate_fetched_rows(rng, codes),
        **_generate_account_tables(rng, bars),
    }


def _generate_bars(rng: random.Random) -> list[dict]:
    bars = _generate_random_walk(rng, "000001.SH", DAYS[5:-1], 5000, 50, 1)
    for n in range(32):
        start, step = rng.choice(
            [(6, 1), (40, 1), (1000, 25), (2000, 50), (4_000_000, 20_000)]
        )
        days = rng.choice(
            [
                DAYS,
                DAYS,
                DAYS[-60:],
                DAYS[-34:],
                DAYS[-33:],
                DAYS[-21:],
                DAYS[-4:],
                DAYS[-1:],
            ]
            + [DAYS[:-2], DAYS[:80], DAYS[:70] + DAYS[125:], DAYS[:50] + DAYS[95::23]]
        )
        adj_factor = rng.choice([1, 0.5, 1.5, 3.37])
        bars += _generate_random_walk(
            rng,
            SYMBOL_TEMPLATES[n % len(SYMBOL_TEMPLATES)].format(100 + n),
            days,
            start,
            step,
            adj_factor,
        )
    base_bars = _generate_random_walk(rng, "600900.SH", DAYS, 1000, 25, 1)
    flat_bars = _generate_random_walk(rng, "600902.SH", DAYS[-90:], 1010, 0, 1)
    zero_price_bars = _generate_random_walk(rng, "600903.SH", DAYS[-30:], 0, 0, 1)
    zero_adjclose_bars = [
        {**bar, "adjclose": 0}
        for bar in _generate_random_walk(rng, "600904.SH", DAYS[-9:], 90, 1, 1)
    ]
    tied_bars = base_bars + [{**bar, "symbol": "600901.SH"} for bar in base_bars]
    return bars + tied_bars + flat_bars + zero_price_bars + zero_adjclose_bars


def _generate_random_walk(
    rng: random.Random,
    symbol: str,
    days: list[date],
    close: int,
    step: int,
    adj_factor: float,
):
    """Generate a random walk in whole cents that tends to rally before each gap and at the end."""
    bars = []
    for i, day in enumerate(days):
        upcoming = days[i : i + 6]
        is_rally = len(upcoming) < 6 or (upcoming[-1] - day).days > 30
        open_price = close + step * rng.randint(-2, 2)
        close += step * (rng.randint(1, 4) if is_rally else rng.randint(-2, 2))
        adj_factor *= 1.01 if rng.random() < 0.02 else 1
        volume = (
            (7 - len(upcoming)) * 300
            if is_rally
            else rng.choice([0, 100, 100, 200, 300, 0.25])
        )
        bar = {
            "symbol": symbol,
            "tradedate": day,
            "open": open_price / 100,
            "high": (max(open_price, close) + step * rng.randint(0, 3)) / 100,
            "low": (min(open_price, close) - step * rng.randint(0, 3)) / 100,
            "close": close / 100,
            "adjclose": round(close * adj_factor) / 100,
            "volume": volume,
            "amount": rng.choice([30_000, 30_000.01, 90_000, 0]),
        }
        if rng.random() < 0.06:
            column = rng.choice(names.NUMERIC_COLUMNS)
            bar[column] = rng.choice(
                [0, None] if column in names.NUMERIC_COLUMNS[4:] else [0, -1]
            )
        bars.append(bar)
    return bars


def _random_symbol_variant(rng: random.Random, symbol: str) -> str | None:
    code, _, market = symbol.partition(".")
    variants = [
        symbol,
        market + code,
        f"{market.lower()}.{code}",
        f" {symbol.lower()}\t",
    ]
    return rng.choice(
        variants * 8 + [None, "", "  ", "sh", "A.B.SH", "SHX.SZ", "SZ.SH", "xq123456"]
    )


def _generate_feed(rng: random.Random, bars: list[dict]) -> list[dict]:
    rows = []
    for seq in rng.sample(range(10**6), 900):
        bar, day = rng.choice(bars), rng.choice(FEED_DAYS)
        row = {name: bar[name] for name in names.NUMERIC_COLUMNS}
        if rng.random() < 0.4:
            edge_values = [
                None,
                math.nan,
                math.inf,
                -math.inf,
                0.004,
                0.125,
                2.5,
                10.375,
            ]
            row[rng.choice(names.NUMERIC_COLUMNS)] = rng.choice(edge_values)
        timestamp = datetime.combine(
            day, rng.choice([time(0), time(7, 59, 59), time(8), time(23, 59)])
        )
        row |= {
            "ingest_seq": seq,
            "instrument": _random_symbol_variant(rng, bar["symbol"]),
            "bar_time": None if rng.random() < 0.03 else timestamp,
            "received_at": timestamp + timedelta(rng.choice([0, 0, 1, 30])),
        }
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _generate_csv_lines(rng: random.Random, bars: list[dict]) -> list[dict]:
    lines = []
    for seq in rng.sample(range(-(10**6), 2 * 10**6), 500):
        (file_name, header), bar = rng.choice(list(HEADERS.items())), rng.choice(
            bars[-400::25]
        )
        values = {
            **{
                name: "" if value is None else str(value) for name, value in bar.items()
            },
            "symbol": _random_symbol_variant(rng, bar["symbol"]) or "",
            "remark": rng.choice(
                ["", 'late, "restated"', "révisé," * 2000, "back\\slash"]
            ),
            "line_seq": "1",
        }
        if rng.random() < 0.5:
            values[rng.choice(names.NUMERIC_COLUMNS)] = rng.choice(MALFORMED_NUMBERS)
        if rng.random() < 0.1:
            values["tradedate"] = rng.choice(MALFORMED_DATES)
        fields = [values[name] for name in header.split(",")]
        quoted = [
            (
                '"' + field.replace('"', '""') + '"'
                if "," in field or rng.random() < 0.1
                else field
            )
            for field in fields
        ]
        line = ",".join(
            rng.choice([quoted] * 12 + [quoted[:-1], [*quoted, ""], [], [header]])
        )
        lines.append(
            {
                "line_seq": seq,
                "file_name": file_name,
                "header_line": header,
                "data_line": line,
            }
        )
    return lines


def _generate_legacy_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(150):
        rounding_cases = [1.005, 0.125, -0.125, 2.675, -19.955, 2.5, -0.001, 1e17, None]
        timestamp = datetime.combine(rng.choice(DAYS), time(rng.choice([0, 15, 23])))
        row = {name: rng.choice(rounding_cases) for name in names.NUMERIC_COLUMNS}
        row["symbol"] = rng.choice(["A", "b ", "", None])
        row["tradedate"] = rng.choice([timestamp] * 9 + [None])
        rows += [row] * rng.randint(1, 2)
    return rows


def _generate_fetched_rows(rng: random.Random, codes: list[str]) -> list[dict]:
    rows = []
    for code in codes:
        for i, day in enumerate([*DAYS[-75:], date(2025, 6, 30)]):
            # Omit forward-adjusted bars on the first run's last day so the next run reprocesses it.
            for flag in "113" if day == date(2025, 6, 20) else "122":
                price = f"{8 + i * 0.0125:.4f}"
                row = dict.fromkeys(("open", "high", "low", "close"), price)
                row |= {
                    "volume": "900" if day == LAST_DAY else "200",
                    "amount": "31005000.00",
                }
                row["bar_date"] = str(day)
                if rng.random() < 0.15:
                    row[rng.choice(list(row))] = rng.choice(
                        [*MALFORMED_NUMBERS, None, "2025-04-31"]
                    )
                rows.append({**row, "code": code, "adjust_flag": flag})
    rng.shuffle(rows)
    return [{**row, "fetch_seq": seq} for seq, row in enumerate(rows)]


def _generate_account_tables(
    rng: random.Random, bars: list[dict]
) -> dict[str, list[dict]]:
    latest_bars = list({bar["symbol"]: bar for bar in bars}.values())
    volatilities = [None, 0, 0.001, 0.015, 0.025, 0.03, 0.0375, 0.5]
    table_rows = {
        name: [] for name in (names.HOLDINGS, names.ORDERS, names.TRADES, names.HISTORY)
    }
    for account_id in range(1, 41):
        for bar in rng.sample(latest_bars, 0 if account_id == 1 else rng.randint(0, 6)):
            adj_buy_price = (bar["adjclose"] or 0) / rng.choice([0.94, 0.95, 1, 1.08])
            table_rows[names.HOLDINGS].append(
                {
                    "account_id": account_id,
                    "symbol": rng.choice([bar["symbol"]] * 9 + [f"{bar['symbol']}?"]),
                    "buy_date": rng.choice(BUY_DATES),
                    "buy_price": bar["open"],
                    "buy_price_hfq": rng.choice(
                        [round(adj_buy_price, 2)] * 4 + [None, 0]
                    ),
                    "shares": rng.choice([0, 50, 100, 100, 150, 250, 500]),
                    "atr_pct_buy": rng.choice(volatilities),
                }
            )
        for bar in latest_bars if account_id == 1 else rng.sample(latest_bars, 4):
            for age_days in rng.sample(
                [-3, 0, 1, 1, 2, 3, 4, 5, 400], 8 if account_id == 1 else 2
            ):
                table_rows[names.ORDERS].append(
                    {
                        "account_id": account_id,
                        "symbol": bar["symbol"],
                        "signal_date": LAST_DAY - timedelta(age_days),
                        "planned_buy_price": round(
                            bar["low"] + rng.choice([-0.01, 0, 0, 0.5]), 2
                        ),
                        "signal_close": rng.choice(
                            [None, 0, round(bar["open"] / 1.02, 2), 1e5]
                        ),
                        "trade_type": rng.choice([0, 0, 1, None]),
                        "status": rng.choice([0] * 6 + [1, 2]),
                        "signal_strength": rng.choice([None, 1.99, 2, 5]),
                        "atr_pct": rng.choice(volatilities),
                    }
                )
        for _ in range(200 if account_id == 1 else 6):
            trade = {
                "account_id": account_id,
                "symbol": rng.choice(latest_bars[::8])["symbol"],
                "trade_type": rng.choice([0, 0, 0, 1, 1, 2]),
                "trade_date": rng.choice([None, date(2020, 1, 1), *FEED_DAYS]),
                "price": rng.choice([0.07, 10.25, 33.33]),
                "shares": rng.choice([None, 0, 50, 100, 250, 350]),
                "reason": rng.choice([None, 0, 1, 10, 63, 64, 129, -1]),
                "pnl_pct": rng.choice(
                    [None, 0, -0.04, 0.05, 0.15, 0.25, -2.675, 1234.35]
                ),
                "fee": rng.choice([None, 0, -1, 12.3, 1234.56]),
            }
            table_rows[names.TRADES] += [trade] * rng.choice([1, 1, 2])
        for day in rng.sample(FEED_DAYS, rng.choice([0, 1, 2, 12, 12])):
            table_rows[names.HISTORY].append(
                {
                    **dict.fromkeys(("available_cash", "daily_pnl", "market_value"), 0),
                    "account_id": account_id,
                    "nav_date": day,
                    "total_assets": rng.choice([0, -50, 20_000, 80_000, 100_000.01]),
                    "daily_ret": (
                        0.0001 if account_id % 3 else rng.choice([-1, 0, 0.0123])
                    ),
                }
            )
    for table, key in {
        names.ORDERS: names.ORDER_KEY,
        names.HISTORY: names.HISTORY_KEY,
    }.items():
        table_rows[table] = list(
            {tuple(map(row.get, key)): row for row in table_rows[table]}.values()
        )
    amounts = [0, 500.25, 1000.5, 5002.5, 10_005, 100_050, 100_050, 3e6]
    random_accounts = [
        account(account_id, rng.choice(amounts), rng.choice(amounts))
        for account_id in range(4, 44)
    ]
    return {
        **table_rows,
        names.ACCOUNTS: [
            account(1),
            {**account(2), "init_capital": 0},
            *random_accounts,
        ],
    }
