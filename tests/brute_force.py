"""Reference model implementation: one request at a time, one least-squares fit per candidate."""

import math
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple, Self

import numpy as np
from numpy.polynomial.chebyshev import Chebyshev, chebvander

from salescurve.functions.shuffles import shuffled_positions
from salescurve.operators.search import SearchSpace
from salescurve.plans import forecasts_sql, models_sql
from tests.support import Record, group_records, run_sql

# A search space small enough to brute-force, in which requests stop after different rounds.
SMALL_SEARCH = SearchSpace(
    fractions=(0.2, 0.14, 0.22), seeds=5, max_degree=7, target_r2=0.98
)


class Candidate(NamedTuple):
    round_no: int
    seed: int
    degree: int
    r2: float


@dataclass
class TrainingSet:
    """Training rows, sorted into the order that the seeded shuffle starts from."""

    rows: list[Record]

    def __post_init__(self) -> None:
        self.rows = sorted(
            self.rows, key=lambda r: (r["campaign"], r["days_left"]), reverse=True
        )
        self.x, self.y = (np.array([row[name] for row in self.rows]) for name in "xy")

    def split(self, seed: int, test_size: int) -> tuple[Self, Self]:
        positions = shuffled_positions(
            np.arange(len(self.rows)), len(self.rows), [seed]
        )
        shuffled = [self.rows[i] for i in positions.ravel().argsort()]
        return TrainingSet(shuffled[test_size:]), TrainingSet(shuffled[:test_size])

    def is_shaky(self, degree: int) -> bool:
        design_matrix = chebvander(2 * self.x - 1, degree)
        return len(set(self.x)) <= degree or np.linalg.cond(design_matrix) > 1e4

    def fit(self, degree: int) -> Chebyshev:
        return Chebyshev(
            np.linalg.lstsq(chebvander(2 * self.x - 1, degree), self.y)[0], [0, 1]
        )

    def errors(self, model: Chebyshev) -> np.ndarray:
        return self.y - model(self.x)

    def rmse(self, model: Chebyshev) -> float:
        return math.sqrt(np.mean(self.errors(model) ** 2))

    def r2(self, model: Chebyshev) -> float:
        if len(set(self.y)) == 1:
            return float(np.abs(self.errors(model)).max() <= 1e-9)
        return 1 - self.rmse(model) ** 2 / self.y.var()

    def ranking(self, space: SearchSpace) -> list[Candidate]:
        """Return the well-conditioned candidates up to the stopping round, highest R2 first."""
        candidates = []
        grid = product(enumerate(space.fractions, 1), range(1, space.seeds + 1))
        for (round_no, fraction), seed in grid:
            train_set, test_set = self.split(seed, math.ceil(fraction * len(self.rows)))
            if len(test_set.rows) == 1:
                continue
            stable_degrees = (
                d for d in range(1, space.max_degree + 1) if not train_set.is_shaky(d)
            )
            candidates += [
                Candidate(round_no, seed, d, test_set.r2(train_set.fit(d)))
                for d in stable_degrees
            ]
        last_round = min(
            (c.round_no for c in candidates if c.r2 >= space.target_r2),
            default=math.inf,
        )
        return sorted(
            (c for c in candidates if c.round_no <= last_round),
            key=lambda c: -round(c.r2, 10),
        )

    def cv_rmse(self, degree: int) -> float | None:
        """Return the leave-one-campaign-out RMSE, or None if any fit is ill-conditioned."""
        residuals = []
        for campaign, rows in group_records(self.rows, "campaign").items():
            train_set = TrainingSet(
                [row for row in self.rows if row["campaign"] != campaign]
            )
            if train_set.is_shaky(degree):
                return None
            residuals += list(TrainingSet(rows).errors(train_set.fit(degree)))
        return math.sqrt(np.mean(np.square(residuals)))

    def model(self, space: SearchSpace) -> Chebyshev:
        best_candidate = self.ranking(space)[0]
        return self.split(best_candidate.seed, 1)[0].fit(best_candidate.degree)


def load_training_sets(
    data_dir: str, label: str = "progress_base"
) -> dict[int, TrainingSet]:
    """Load the training set of each accepted request using the reference SQL."""
    query = f"""
        SELECT request_id, c.campaign, days_left, x, c.{label} AS y
        FROM ({models_sql.ACCEPTED_TRAINING})
        JOIN (SELECT request_id, run_name FROM forecast_requests) USING (request_id)
        JOIN ({models_sql.RUN_CURVES}) c USING (run_name, campaign, days_left)
    """
    rows_by_request = group_records(run_sql(data_dir, query), "request_id")
    return {
        request_id: TrainingSet(rows) for request_id, rows in rows_by_request.items()
    }


def forecast(
    data_dir: str, membership: bool, label: str = "progress_base", uplift: int = 0
) -> list[Record]:
    """Return every forecast day with its calendar columns and estimates from `SMALL_SEARCH`."""
    days_query = (
        forecasts_sql.MEMBERSHIP_DAYS if membership else forecasts_sql.FORECAST_DAYS
    )
    training_sets = load_training_sets(data_dir, label)
    rows = []
    for request_id, calendar in group_records(
        run_sql(data_dir, days_query), "request_id"
    ).items():
        calendar.sort(key=lambda day: -day["days_left"])
        model = training_sets[request_id].model(SMALL_SEARCH)
        cum_member_tickets = 0
        previous_day = {}
        for day in calendar:
            cum_member_tickets += day.get("member_tickets", 0)
            day["degree"] = model.degree()
            day["uplift"] = uplift * (day["days_left"] <= 2)
            day["est_progress"] = model(day["elapsed"])
            extra_tickets = cum_member_tickets + day["uplift"]
            day["est_cum_tickets"] = (
                day["est_progress"] * day["issue_size"] + extra_tickets
            )
            day["est_daily_progress"] = day["est_progress"] - previous_day.get(
                "est_progress", 0
            )
            day["est_daily_tickets"] = day["est_cum_tickets"] - previous_day.get(
                "est_cum_tickets", 0
            )
            rows.append(previous_day := day)
    return rows


def only(rows: list[Record], columns: list[str]) -> list[Record]:
    return [{name: row[name] for name in columns} for row in rows]
