"""A small market in which everything that can go wrong does. All of it is made up for the tests."""

import random
from datetime import date, datetime, timedelta

from barlake.functions.dates import get_date_range
from tests.support import CSV_HEADER, make_job_run, make_raw_bar, make_vendor_file

DAYS = get_date_range(date(2024, 11, 20), date(2025, 4, 24))
WEEKDAYS = [day for day in DAYS if day.weekday() < 5]
DELIVERY_DAY = date(2025, 4, 25)
SILENT_DAY = date(2025, 1, 15)
SPOILT_DAY = date(2025, 2, 12)
RETRACTED_DAY = date(2025, 3, 19)

# The last two sort differently by code point and by UTF-16 code unit.
RANDOM_WALK_SYMBOLS = [
    "0700",
    "M&M",
    "a b",
    "abc",
    "ABC",
    "É.-",
    "X.NS",
    "FUND",
    "",
    "Ａ",
    "\U0001f600",
]

DEFECTS = [
    {"close": None},
    {"close": 0.0},
    {"close": -5.0},
    {"volume": None},
    {"volume": 0},
    {"volume": -7},
    {"volume": 6_000_000_000},
    {"open": None},
    {"open": 0.0},
    {"high": None},
    {"low": 1e6},
    {"bar_ts": None},
    {"bar_ts": datetime(2024, 1, 1)},
    dict.fromkeys(["open", "high", "low", "close", "volume"]),
]


def _random_walk_bars(rng):
    market_returns = {day: rng.gauss(0, 0.012) for day in DAYS}
    for i, symbol in enumerate(RANDOM_WALK_SYMBOLS):
        close = 50.0 + 20 * i
        for day in DAYS if i < 2 else WEEKDAYS:
            close = round(
                close * (1 + market_returns[day] + rng.gauss(0, 0.003 * (1 + i))), 2
            )
            row = make_raw_bar(
                symbol,
                day,
                close,
                f"13:{rng.randint(30, 59)}:00",
                open=close + rng.choice([-1, 0, 1]),
            )
            row |= {
                "volume": int(rng.lognormvariate(8, 1)),
                "source": rng.choice(["feed", "feed", "Feed "]),
            }
            if rng.random() < 0.96:
                yield row | (rng.choice(DEFECTS) if rng.random() < 0.06 else {})
            if rng.random() < 0.05:
                late_ingested_at = (
                    f"{day + timedelta(days=rng.randint(1, 20))}T00:00:00.000100"
                )
                yield row | rng.choice([{}, {"close": close + 1}, *DEFECTS[:5]]) | {
                    "ingested_at": late_ingested_at
                }


def _edge_case_bars():
    for i, day in enumerate(WEEKDAYS):
        yield make_raw_bar("FLAT", day, 33.33)
        yield make_raw_bar("THAWS", day, 20.0 + max(i - 90, 0) % 3)
        yield make_raw_bar(
            "SPLITS", day, (400.0 if i < 50 else 200.0) + i % 7 * (i < 80)
        )
        if i < 70:
            yield make_raw_bar("ENDS", day, 70.0 + i % 5)
        if not 25 < i < 105:
            yield make_raw_bar("PAUSES", day, 60.0 + i % 4)
        if i < 8:
            yield make_raw_bar("GROWS", day, float(11**i * 10 ** (7 - i)))
    yield make_raw_bar("ONCE", DAYS[-1])
    yield make_raw_bar("NEVER", WEEKDAYS[3], None)
    yield make_raw_bar("GONE", WEEKDAYS[60])
    yield make_raw_bar("GONE", WEEKDAYS[60], None, at="2025-04-01T09:00:00")
    yield make_raw_bar("0700", DELIVERY_DAY, 1.0, at="2025-05-30T09:00:00")


def _session_boundary_bars():
    """Return bars ingested 10 minutes, 10 minutes + 1 microsecond, and under a second apart, in New York's DST gap."""
    times = [
        "02:10:00",
        "02:20:00",
        "02:30:00.000001",
        "02:45:00",
        "02:45:00.250000",
        "02:45:00.500000",
        "02:45:01",
    ]
    closes = [10.0, 10.0, 11.0, 10.0, None, None, 10.0]
    return [
        make_raw_bar("FUND", date(2025, 3, 9), close, at, source="poller")
        for at, close in zip(times, closes)
    ]


def _raw_bars(rng):
    random_walk_rows = list(_random_walk_bars(rng))
    cloned_rows = [
        row | {"symbol": "TWIN"} for row in random_walk_rows if row["symbol"] == "ABC"
    ]
    rows = [
        row
        for row in (
            *random_walk_rows,
            *cloned_rows,
            *_edge_case_bars(),
            *_session_boundary_bars(),
        )
        if row["run_date"] != SILENT_DAY
    ]
    rows = [
        row | {"close": None} if row["run_date"] == SPOILT_DAY else row for row in rows
    ]
    retracted_symbols = sorted(
        {row["symbol"] for row in rows if row["run_date"] == RETRACTED_DAY}
    )
    rows += [
        make_raw_bar(symbol, RETRACTED_DAY, None, at="2025-04-20T10:00:00")
        for symbol in retracted_symbols
    ]
    rows += rng.sample(rows, 80) + _session_boundary_bars() * 100
    rng.shuffle(rows)
    return rows


def _vendor_files():
    # Synthetic CSV content, deliberately malformed.
    day = DELIVERY_DAY
    bodies = [
        None,
        "",
        "  \r\n \n",
        "\t",
        CSV_HEADER,
        "<html>\n<p>Busy, try again</p>",
        f"Date,Close,close\n{day},1,2",
        f"Date,Trade Date,Close\n{day},{day},2",
        f"Date,,Close,\n{day},,2,",
        f"Update,Date  Time,date_,ÉTAT\n{day},1,2,3",
        f"\n  \r\n volume , CLOSE,Adj  Close,Trade Date \r\n\r\n 7 , 2.50 ,9, {day} 09:15:00+05:30 \r\n",
        f"{CSV_HEADER}\n{day},1\n{day},1,2,3,4,5,6,7\n,,,,,\n{day},1,2,1,2,5\r",
        f"{CSV_HEADER}\n{day},NaN,1e3,+4,12..5,1.0\n{day},.5,5.,-0.25,٣,-9223372036854775808",
        f"{CSV_HEADER}\n2025-02-30,n/a,-,\t1,1 1,9223372036854775808\n2025-4-25,1,1,1,1,007\n25/04/2025,1,1,1,1,1",
    ]
    files = [
        make_vendor_file(i, f"ODD{i}", day, body=body) for i, body in enumerate(bodies)
    ]
    files += [
        make_vendor_file(100 + i, symbol, day, str(90 + i))
        for i, symbol in enumerate(RANDOM_WALK_SYMBOLS)
    ]
    files += [
        make_vendor_file(200, "ABC", day, "150"),
        make_vendor_file(201, "ABC", day, at="14:00:00", body=None),
        make_vendor_file(202, "M&M", day, "n/a", at="14:00:00.500000", source="backup"),
        make_vendor_file(203, "FUND", day, "170", at="09:00:00"),
        make_vendor_file(204, "PAUSES", day, "61"),
        make_vendor_file(205, "FLAT", day, ticker="FLAT.ns"),
        make_vendor_file(206, "UNWATCHED", day),
        make_vendor_file(207, "abc", WEEKDAYS[40], "77", at="01:00:00"),
        make_vendor_file(208, "0700", date(2025, 3, 9), at="02:30:00"),
        make_vendor_file(209, "ABC", date(2025, 4, 28), body=None),
    ]
    return files + files[8:20]


def _symbol_metadata():
    sectors = ["Banks", "Pulp, Paper", "Cafés", "banks"]
    base_rows = [
        (symbol, sectors[i % 4], "mid_cap")
        for i, symbol in enumerate(RANDOM_WALK_SYMBOLS[1:])
    ]
    return base_rows + [
        *[("M&M", "Banks", "large_cap")] * 3,
        ("a b", "Banks", None),
        ("FUND", None, "small_cap"),
        ("FLAT", "Still", "mid_cap"),
        ("TWIN", "Tied", "mid_cap"),
        ("TWIN", "Tied too", "mid_cap"),
        ("GONE", "Vanishes", "mid_cap"),
        (" ends", 'Say "when"', " mid "),
        ("Ends ", "two\nlines\r\nand\rmore", "back\\slash\\"),
        ("#UNTRADED", "", "null"),
        (None, "Banks", None),
        (None, None, None),
    ]


def _watchlists():
    malformed_file_symbols = ",".join(f"ODD{i}" for i in range(14))
    symbol_lists = [
        ",".join(RANDOM_WALK_SYMBOLS),
        " FUND,\tABC\r\n,,ABC, TWIN ,FLAT,THAWS,ENDS,nobody",
        f"SPLITS,PAUSES,0700,M&M,{malformed_file_symbols}",
        " , ",
        "",
        None,
    ]
    return [(i, "desk", symbols) for i, symbols in enumerate(symbol_lists)]


def _corporate_actions():
    day = WEEKDAYS[50]
    price_adjustments = [
        *[("SPLITS", day, "split", 0.5)] * 2,
        ("SPLITS", day, "dividend", 0.99),
        ("ABC", date(2025, 2, 8), "split", 0.2),
        ("ABC", date(2025, 5, 20), "dividend", 0.98),
        ("PAUSES", WEEKDAYS[40], "split", 0.5),
        ("PAUSES", WEEKDAYS[45], "split", 4.0),
        ("0700", None, "split", 0.5),
        ("0700", day, "split", 0.0),
        ("0700", day, "dividend", None),
        ("0700", day, "Split", 0.5),
    ]
    rename_chain = ["ENDS", *(f"STEP{i}" for i in range(9)), "PAUSES"]
    renames = [
        *((old, day, new) for old, new in zip(rename_chain, rename_chain[1:])),
        *(
            (old, day, new)
            for old, new in [("abc", "RING1"), ("RING1", "RING2"), ("RING2", "RING1")]
        ),
        ("FLAT", WEEKDAYS[9], "NEWER"),
        ("FLAT", WEEKDAYS[9], "NEWEST"),
        ("FLAT", WEEKDAYS[1], "OLDER"),
        ("FUND", day, "FUND"),
        ("FUND", None, "UNDATED"),
        ("FUND", day, None),
    ]
    actions = [(*action, None) for action in price_adjustments] + [
        (old, effective_date, "rename", None, new)
        for old, effective_date, new in renames
    ]
    return [(i, *action) for i, action in enumerate(actions)]


def _job_runs(rng):
    outcomes = ["success"] * 8 + ["failed", None]
    runs = [
        make_job_run(f"first-{day}", day, rng.choice(outcomes))
        for day in WEEKDAYS
        if day != WEEKDAYS[7]
    ]
    runs += [
        make_job_run(f"again-{day}", day, "failed", at="18:00:00")
        for day in (WEEKDAYS[2], SILENT_DAY, SPOILT_DAY)
    ]
    return runs + [
        make_job_run("same-start", WEEKDAYS[5], "SUCCESS"),
        make_job_run("early", date(2024, 11, 15)),
    ]


def make_edge_case_tables():
    rng = random.Random(7)
    holidays = [
        date(2024, 12, 25),
        date(2025, 1, 1),
        date(2025, 1, 1),
        date(2025, 1, 26),
        date(2025, 3, 14),
    ]
    return {
        "raw_bars": _raw_bars(rng),
        "vendor_files": _vendor_files(),
        "symbol_metadata": _symbol_metadata(),
        "watchlists": _watchlists(),
        "corporate_actions": _corporate_actions(),
        "market_holidays": [(day, None) for day in holidays],
        "job_runs": _job_runs(rng),
    }
