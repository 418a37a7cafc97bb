"""Edge-case dataset for a small retail chain. All data, including the malformed JSON, is synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

FIRST_DAY = date(2017, 5, 20)
LAST_BOOKED_DAY = date(2017, 8, 15)

STORES = [
    (1, "Ñandú", "North", "A", 10),
    (2, "ñandú ", "missing", "B", 2),
    (3, None, None, None, None),
    (10, "MISSING", "North", "missing", 2),
    (11, "", "South", "A", 7),
    (12, "Twin", "South", "C", 8),
    (13, "twin", "West", "D", 9),
    (77, "Idle", "Idle", "Z", 99),
]

HOLIDAYS = [
    (date(2006, 1, 1), "Event", "National", "Land", "long ago", False),
    (date(2017, 5, 28), "Holiday", "Local", "Ñandú", 'the "first" one', False),
    (date(2017, 6, 10), "holiday", "Local", "Ñandú", "lower case", None),
    (date(2017, 6, 11), "Holiday ", None, None, None, False),
    (date(2017, 6, 24), "Event", "Local", "Twin", "a fair,\nover two lines", False),
    (date(2017, 6, 24), "Holiday", None, "Twin", "moved", True),
    (date(2017, 6, 24), "Holiday", "National", "Land", "twice", False),
    (date(2017, 6, 24), "Holiday", "National", "Land", "twice", False),
    (date(2017, 6, 24), None, "Local", "", " untyped ", False),
    (date(2017, 7, 28), "Holiday", "National", "Land", "", False),
    (date(2017, 7, 29), "Holiday", "National", "Land", "the day after", False),
    (date(2017, 8, 20), "Bridge", "National", "Land", "in the test period", False),
    (date(2017, 8, 20), "Holiday", "Regional", "North", "the last one", False),
    (date(2030, 1, 1), "Transfer", "Local", "Unmet", "far ahead", False),
]


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def _generate_sales(rng: random.Random) -> list[tuple]:
    def sample_values(mean_sales: float) -> tuple:
        sales = rng.choices(
            [
                round(rng.expovariate(1 / mean_sales), 1),
                None,
                0.0,
                -2.0,
                50 * mean_sales,
            ],
            [40, 2, 3, 1, 1],
        )
        return sales[0], rng.choices([0, 1, 2, 7, None], [12, 2, 2, 1, 2])[0]

    rows, days = [], _date_range(FIRST_DAY, LAST_BOOKED_DAY)
    days.remove(date(2017, 7, 4))
    for store, family, mean_sales in [
        (1, "TEA,COFFEE", 30.0),
        (1, 'PIZZA 12"', 5.0),
        (2, " bread ", 9.0),
        (3, "茶具😀", 2.0),
        (10, "missing", 70.0),
        (99, "TEA,COFFEE", 12.0),
        (11, "～", 4.0),
    ]:
        for day in days:
            rows += [
                (day, store, family, *sample_values(mean_sales))
                for _ in range(rng.choices([0, 1, 2], [2, 12, 1])[0])
            ]
    # Data skew: one (series, day) key holds about a third of all rows, and the series has a long run of null promotions.
    rows += [
        (date(2017, 6, 24), 1, "TEA,COFFEE", *sample_values(30.0)) for _ in range(260)
    ]
    rows += [(date(2017, 6, 25), 1, "TEA,COFFEE", 30.0, None)] * 40
    # Two stores whose totals are equal only up to floating-point rounding.
    amounts = [0.1, 0.2, 0.3, 41.7, 333.3]
    rows += [(date(2017, 7, 1), 12, "twin a", amount, 0) for amount in amounts]
    rows += [
        (date(2017, 7, 1), 13, "twin b", amount, 0) for amount in reversed(amounts)
    ]
    rows += [
        (day, 2, "steady", 0.1, day.day % 2)
        for day in _date_range(date(2017, 7, 20), LAST_BOOKED_DAY)
    ]
    rows += [
        (date(2017, 7, 9), 4, "never known", None, None),
        (date(2017, 8, 1), 2, "", 3.0, 12_345_678),
    ]
    rng.shuffle(rows)
    return [(3 * index, *row) for index, row in enumerate(rows)]


def _generate_test_rows(rng: random.Random) -> list[tuple]:
    series_keys = [(1, "TEA,COFFEE"), (2, " bread "), (500, "only in test")]
    days = _date_range(LAST_BOOKED_DAY, date(2017, 9, 1))
    rows = [
        (day, *key, rng.choice([0, 0, 1, 3, None]))
        for key in series_keys
        for day in days + days[3:5]
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_transactions(rng: random.Random) -> list[tuple]:
    rows = [
        (day, store, rng.choices([rng.randrange(1, 90), 0, None], [20, 1, 1])[0])
        for day in _date_range(FIRST_DAY - timedelta(2), LAST_BOOKED_DAY)
        for store in (1, 2, 10, 77)
        if rng.random() < 0.9
    ]
    return rows + rows[::7] + [rows[40]] * 150


def _generate_oil_prices(rng: random.Random) -> list[tuple]:
    days = [
        day for day in _date_range(FIRST_DAY, date(2017, 8, 31)) if day.weekday() < 5
    ]
    prices = [round(50 + rng.gauss(0, 0.5), 2) for _ in days]
    for index, price in {
        0: None,
        1: None,
        9: None,
        10: None,
        11: None,
        20: 62.0,
        30: None,
        -4: 0.0,
        -1: None,
    }.items():
        prices[index] = price
    return rng.sample(list(zip(days, prices)), len(days))


def _generate_revisions(rng: random.Random, sales_rows: list[tuple]) -> list[tuple]:
    rows = []
    for revision_id in range(120):
        row_id, day, store, family, *_ = (
            sales_rows[0] if revision_id % 3 == 0 else rng.choice(sales_rows[:60])
        )
        revised_at = datetime(2017, 8, rng.randrange(1, 4), tzinfo=UTC)
        values = rng.choice([None, -1.0, 8.5]), rng.choice([None, 0, 1])
        row_id += revision_id % 7 == 1
        day += timedelta(rng.choice([0, 0, 0, -400]))
        rows.append((revision_id, revised_at, row_id, day, store, family, *values))
    return rng.sample(rows + rows[::5] + [rows[1]] * 70, 214)


def _build_history_json(scores: list[float | None]) -> str:
    other_metrics = {
        "overall_r2": 1,
        "public_rmsle": 5e-05,
        "per_day_rmsle": [1.5, None, math.nan, 0, 2, 0.25],
    }
    metrics = [{"overall_rmsle": score, **other_metrics} for score in scores]
    history = {
        "train_losses": scores,
        "val_losses": scores[:-1],
        "train_metrics": metrics[:1],
        "val_metrics": metrics,
    }
    return json.dumps(
        {**history, "best_val_loss": math.inf}, indent=len(scores) % 2 or None
    )


def _generate_runs() -> list[tuple]:
    full_config = '{"model_type": "seq2seq", "timesteps": 90, "latent_dim": 8, "dropout": 0, "batch_size": 4, "lr": 5e-05}'
    run_specs = [
        (
            "first",
            full_config,
            _build_history_json([0.9, 0.7, 0.7, 0.8, math.nan, None, 0.75, 0.1]),
        ),
        (
            "first",
            '\n{\n "model_type": null, "other": {"lr": 3}\n}\n',
            _build_history_json([math.nan] * 6),
        ),
        ("evaluation_results", full_config, _build_history_json([0.5])),
        ("cut off", full_config[:-9], _build_history_json([0.4, 0.3])[:-1]),
        ("absent", None, None),
        ("blank", "", ""),
        ("no epochs", "{}", _build_history_json([])),
        ("a list", f"[{full_config}]", "[]"),
        ("two objects", full_config + full_config, _build_history_json([0.2]) + " x"),
        (
            "falling",
            '{"model_type": "CNN "}',
            _build_history_json([math.inf, 0.6, -math.inf, 0.5, 0.55]),
        ),
        ("bare null", "null", '{"train_losses": [1], "val_metrics": [null, {}]}'),
    ]
    saved_at = datetime(2017, 8, 20, tzinfo=UTC)
    indexed_specs = enumerate(run_specs, 1)
    return [
        (run_id, name, saved_at - timedelta(run_id % 2), *json_strings)
        for run_id, (name, *json_strings) in indexed_specs
    ]


def _generate_forecasts(rng: random.Random, sales_rows: list[tuple]) -> list[tuple]:
    start = date(2017, 7, 26)
    series_keys = sorted({row[2:4] for row in sales_rows})
    windows = [
        (1, start),
        (1, date(2017, 6, 20)),
        (1, date(2017, 7, 20)),
        (3, start),
        (4, start),
        (50, start),
    ]
    rows = [
        (run_id, *key, day, [round(rng.gauss(15, 12), 2) for _ in range(16)])
        for run_id, day in windows
        for key in series_keys
    ]
    invalid_predictions = [
        None,
        [],
        [1.0] * 15,
        [1.0] * 17,
        *([value] + [1.0] * 15 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    rows += [
        (1, 1, f"damaged {index}", start, predictions)
        for index, predictions in enumerate(invalid_predictions)
    ]
    # Constant targets: run 2 predicts them exactly, while runs 7 and 10 have identical errors.
    rows += [
        (2, 2, "steady", start, [0.1] * 16),
        *[(run_id, 5, "unsold", start, [2.0] * 16) for run_id in (7, 10)],
    ]
    return rows + rows[::4] + [rows[0]] * 50


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of each table, keyed by table name. The output is deterministic."""
    rng = random.Random(7)
    sales_rows = _generate_sales(rng)
    return {
        "sales_train": sales_rows,
        "sales_test": _generate_test_rows(rng),
        "stores": STORES,
        "holidays_events": HOLIDAYS,
        "store_transactions": _generate_transactions(rng),
        "oil_prices": _generate_oil_prices(rng),
        "sales_revisions": _generate_revisions(rng, sales_rows),
        "model_runs": _generate_runs(),
        "run_forecasts": _generate_forecasts(rng, sales_rows),
    }
