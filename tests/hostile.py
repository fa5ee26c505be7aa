"""Synthetic edge-case tables with ties, skewed keys and extreme values."""

import json
import random
from datetime import date, datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_SUFFIXES = ["", " ", "a", "A", "\n", "é", "\uffff", "😀"]
CODES = [f"{10_000 + n}{suffix}" for n in range(9) for suffix in EDGE_CASE_SUFFIXES]
DESCRIPTIONS = [
    None,
    "",
    " ",
    "JUG",
    " JUG\u00a0",
    "\tJUG",
    "jug",
    "\u3000É ",
    "\uffff",
    "😀",
]

# The dates span the Unix epoch because truncation and flooring differ for negative timestamps.
FIRST_DAY = datetime(1969, 11, 15)

# A pre-Gregorian timestamp, and one in a daylight saving gap of the test session's time zone.
EDGE_CASE_TIMESTAMPS = [datetime(1500, 3, 1), datetime(1970, 4, 26, 2)]


class EdgeCaseGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def skewed(self, values):
        """Return the first value with probability 1/3; otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def moment(self) -> datetime:
        hour = self.choice([0, 12, 24 - 1e-9])
        return FIRST_DAY + timedelta(self.skewed(range(100)), hours=hour)

    def line(self) -> dict:
        sign, prefix = self.mostly((1, ""), (-1, "C"), (1, "C"), (1, "c"))
        return {
            "invoice": f"{prefix}{self.skewed(range(40))}",
            "stock_code": self.mostly(self.skewed(CODES), None, "", "POST", " 10000"),
            "description": self.choice(DESCRIPTIONS),
            "quantity": self.mostly(sign, 0, -1, 2),
            "invoice_ts": self.mostly(self.moment(), *EDGE_CASE_TIMESTAMPS),
            "price": self.mostly(1.25, 0.0, -0.0, 1e-300, -INFINITY),
            "customer_id": self.mostly(float(self.skewed(range(5))), None, NAN, -0.0),
            "country": self.skewed(["Ostrelia", "ostrelia", "", None]),
        }

    def batch_line(self) -> dict:
        batch_id = self.skewed(range(-3, 60))
        faults = [{"quantity": value} for value in (0.5, 1.5, NAN, None)]
        faults += [
            {"price": NAN},
            {"invoice": None},
            {"invoice_ts": None},
            {"stock_code": "99999"},
        ]
        received_at = FIRST_DAY + timedelta(hours=28 * batch_id)
        batch_fields = {"batch_id": batch_id, "received_at": received_at}
        return self.line() | batch_fields | self.mostly({}, *faults)

    def demand(self) -> tuple:
        units = self.mostly(self.randint(-1, 3), None, -40, 10**6)
        return self.mostly(self.skewed(CODES), None, ""), self.moment().date(), units

    def prediction(self) -> float | None:
        return self.mostly(self.randint(-2, 8) / 2, None, NAN, INFINITY, -INFINITY)

    def report(self) -> str | None:
        mae = self.mostly(self.choice([2.97, 3, 9.8, 9.9, 10]), 0, -1, None, "9", NAN)
        report_json = json.dumps(
            {"mae": mae, "trained_at": self.randrange(6), "n_test": 28}
        )
        return self.mostly(report_json, None, report_json[:-1], f"[{report_json}]")


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table read by the jobs that have equivalent SQL."""
    rng = EdgeCaseGenerator(seed)
    models = [f"{prefix}{n}" for n in range(15) for prefix in "mM"]
    keys = {
        (rng.skewed(range(9)), rng.skewed(CODES), rng.moment().date())
        for _ in range(3000)
    }
    forecasts = [
        (*key, rng.prediction(), rng.prediction() if key[0] % 3 else None)
        for key in sorted(keys)
    ]
    runs = [
        (run_id, rng.skewed(models), rng.report(), None) for run_id in range(-5, 200)
    ]
    far_future_row = ("late", date(2999, 1, 1), 1)
    return {
        "invoice_lines": [rng.line() for _ in range(8000)],
        "line_batches": [rng.batch_line() for _ in range(1200)],
        "daily_demand": [far_future_row, *(rng.demand() for _ in range(6000))],
        "forecast_log": forecasts + rng.choices(forecasts, k=500),
        "challenger_reports": runs + rng.choices(runs, k=50),
        "champion_records": [(model, rng.report(), "old") for model in models[5:]],
    }
