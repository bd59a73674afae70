"""The forecaster: from curves and a table of requests to day-by-day forecasts."""

from collections.abc import Iterable
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salescurve.operators import estimates
from salescurve.operators.blocks import BLOCK_ROWS, TrainingBlocks
from salescurve.operators.curves import build_curves, aggregate_run_sales
from salescurve.operators.feeds import prune_lines
from salescurve.operators.regression import fit_fixed_degree
from salescurve.operators.requests import (
    collect_series,
    drop_latest_day,
    join_training_series,
    get_referenced_campaigns,
    rejection_reason,
    validate_requests,
)
from salescurve.operators.search import SearchSpace, fit_best_models
from salescurve.rules import MEMBERSHIP_CHANNEL, RUN_FEEDS
from salescurve.sources.scratch import materialize


class Forecaster:
    """Forecasts any number of requests together; a faulty request never stops the others.

    The curves are read once, on construction. Each later stage is computed when first needed, and
    checkpointed if several others read it.

    Args:
        curves: sales curves with a `run_name`, as `build_curves` gives them.
        requests: rows of the `forecast_requests` table.
        feature: the curve column to use as x. Forecasts are read off at x from 0 to 1.
        label: the curve column to use as y, a share of the issue.
        space: the candidates that the model search tries.
        block_rows: the number of training rows beyond which a request is shared among tasks.
        any_run: whether to accept run names beyond the scheduled ones.
    """

    def __init__(
        self,
        curves: DataFrame,
        requests: DataFrame,
        feature: str = "elapsed",
        label: str = "progress_base",
        space: SearchSpace = SearchSpace(),
        block_rows: int = BLOCK_ROWS,
        any_run: bool = False,
    ) -> None:
        self.series = materialize(collect_series(curves, feature, label))
        self.requests = requests
        self.space = space
        self.block_rows = block_rows
        self.any_run = any_run
        self.training = drop_latest_day(join_training_series(requests, self.series))

    @classmethod
    def from_feeds(
        cls,
        lines: DataFrame,
        catalog: DataFrame,
        requests: DataFrame,
        runs: Iterable[str] = tuple(RUN_FEEDS),
        membership_channel: str = MEMBERSHIP_CHANNEL,
        **settings: Any,
    ) -> Self:
        """Start from feed lines, and build curves only for the campaigns that a request names."""
        named = materialize(
            catalog.join(get_referenced_campaigns(requests), "campaign", "semi")
        )
        sales = aggregate_run_sales(
            prune_lines(lines, named), named, runs, membership_channel
        )
        return cls(build_curves(sales), requests, **settings)

    @cached_property
    def validated(self) -> DataFrame:
        """All requests with their status, their target's figures and their membership source."""
        validated = validate_requests(
            self.requests, self.series, self.training, self.any_run
        )
        return materialize(estimates.with_membership_source(validated).drop("training"))

    def accepted(self, membership: bool = False) -> DataFrame:
        """The requests that can be forecast, with or without `membership` sales."""
        return self.validated.where(rejection_reason(membership).isNull())

    def rejected(self, membership: bool = False) -> DataFrame:
        """The other requests, each with its `reason`."""
        reason = rejection_reason(membership).alias("reason")
        reasons = self.validated.select("request_id", "run_name", "campaign", reason)
        return reasons.where(col("reason").isNotNull())

    @property
    def accepted_training(self) -> DataFrame:
        """The training series of the accepted requests."""
        return self.training.join(self.accepted(), "request_id", "semi")

    @cached_property
    def blocks(self) -> TrainingBlocks:
        """The accepted training series, laid out for fitting."""
        return TrainingBlocks.arrange(self.accepted_training, self.block_rows)

    @cached_property
    def models(self) -> DataFrame:
        """One model per accepted request: the degree that wins its search, refitted.

        Each action on it searches anew, so materialize it to read it more than once.
        """
        return fit_best_models(self.blocks, self.space)

    def models_of_degree(self, degree: int) -> DataFrame:
        """One model of the given degree per accepted request, fitted to all its rows."""
        return fit_fixed_degree(self.blocks, degree)

    def member_requests(self) -> DataFrame:
        """The requests accepted with membership sales, each with its source's `members`."""
        return estimates.attach_members(self.accepted(membership=True), self.series)

    def plain(self, models: DataFrame | None = None, uplift: int = 0) -> DataFrame:
        """Forecast progress and tickets without membership sales.

        Args:
            models: stored or fixed-degree models to use in place of a search.
            uplift: tickets that a planned closing push adds.
        """
        return _scale_with_uplift(self._progress(self.accepted(), models), uplift)

    def with_membership(
        self, models: DataFrame | None = None, uplift: int = 0
    ) -> DataFrame:
        """Forecast tickets as `plain` does, and add membership sales on top."""
        days = estimates.look_up_membership(
            self._progress(self.member_requests(), models)
        )
        return estimates.overlay_membership(
            _scale_with_uplift(estimates.fill_membership(days), uplift)
        )

    def _progress(self, requests: DataFrame, models: DataFrame | None) -> DataFrame:
        return estimates.predict_progress(
            requests, self.models if models is None else models
        )


def _scale_with_uplift(days: DataFrame, uplift: int) -> DataFrame:
    return estimates.add_uplift(estimates.scale_to_tickets(days), uplift)
