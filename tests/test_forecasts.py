"""Test forecasts and their reports against a per-request reference implementation."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from salescurve.plans import (
    curves,
    curves_sql,
    forecasts,
    forecasts_sql,
    models,
    models_sql,
    outlooks,
    peers_sql,
    sales_sql,
)
from tests import awkward, brute_force
from tests.brute_force import SMALL_SEARCH, only
from tests.support import (
    Record,
    assert_same_rows,
    group_records,
    to_records,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("shared_forecasters")


@pytest.fixture(scope="module")
def plain(awkward_dir) -> list[Record]:
    return brute_force.forecast(awkward_dir, membership=False)


@pytest.fixture(scope="module")
def with_members(awkward_dir) -> list[Record]:
    return brute_force.forecast(awkward_dir, membership=True)


def get_latest_forecasts(rows: list[Record], run_name: str) -> list[Record]:
    campaigns = group_records(
        [row for row in rows if row["run_name"] == run_name], "campaign"
    ).values()
    return [
        day
        for days in campaigns
        for day in max(group_records(days, "request_id").items())[1]
    ]


def write_two_campaigns(folder, own_members: int) -> str:
    """Write a closed campaign and an open one whose complete days lie on the line 0.1 + 0.4 x."""
    base_sales = [
        (1, f"2024-01-{d}", n) for d, n in zip(range(5, 12), (10, 10, 10, 10, 6, 3, 1))
    ]
    base_sales += [(2, "2024-02-05", 20), (2, "2024-02-06", 20), (2, "2024-02-07", 7)]
    member_sales = [
        (1, "2024-01-06", 3),
        (1, "2024-01-08", 5),
        (2, "2024-02-07", own_members),
    ]
    return write_tables(
        folder,
        campaigns=[
            (1, "A", "2024-01-10", None, 100),
            (2, "B", "2024-02-10", None, 200),
        ],
        physical_feed=[
            (key, None, day, tickets, "Kiosk", None) for key, day, tickets in base_sales
        ],
        digital_feed=[
            (key, None, day, tickets, "Membresias", None)
            for key, day, tickets in member_sales
        ],
        forecast_requests=[(1, "national", "B", 200, "11/2/2024", ["A", "B"])],
    )


def test_curves_match_hand_computed_values(spark, tmp_path):
    curves_df = curves.national_sales_curves(
        spark, write_two_campaigns(tmp_path, own_members=4)
    )
    assert to_sorted_tuples(
        curves_df, "campaign", "days_left", "cum_base", "cum_total", "elapsed"
    ) == [
        ("A", 1, 50, 58, 1.0),
        ("A", 2, 40, 48, 0.75),
        ("A", 3, 30, 33, 0.5),
        ("A", 4, 20, 23, 0.25),
        ("A", 5, 10, 10, 0.0),
        ("B", 3, 47, 51, 0.5),
        ("B", 4, 40, 40, 0.25),
        ("B", 5, 20, 20, 0.0),
    ]


@pytest.mark.parametrize(
    ("own_members", "cumulative"),
    [(4, [20, 40, 64, 84, 104]), (0, [20, 43, 63, 88, 108])],
)
def test_forecast_matches_hand_computed_values(
    spark, tmp_path, own_members, cumulative
):
    forecast_df = forecasts.forecast_fixed_degree(
        spark, write_two_campaigns(tmp_path, own_members), degree=1
    )
    expected = [
        {
            "days_left": 5 - index,
            "forecast_date": date(2024, 2, 7 + index),
            "campaign_day_id": 453292 + 10 * index,
            "est_cum_tickets": float(total),
            "est_daily_tickets": float(daily),
        }
        for index, (total, daily) in enumerate(
            zip(cumulative, np.diff([0, *cumulative]))
        )
    ]
    assert_same_rows(forecast_df, expected)


def test_model_selection_breaks_ties_by_seed_and_degree(spark, tmp_path):
    selection_df = models.model_selection(
        spark, write_two_campaigns(tmp_path, own_members=4)
    )
    ranking = to_sorted_tuples(
        selection_df, "place", "round_no", "seed", "degree", "rounds_run"
    )
    assert ranking == [(1, 1, 1, 1, 1), (2, 1, 1, 2, 1), (3, 1, 1, 3, 1)]


def test_custom_feature_is_evaluated_on_unit_interval(spark, tmp_path):
    folder = write_two_campaigns(tmp_path, own_members=4)
    forecast_df = forecasts.forecast_plain(
        spark, folder, feature="days_left", space=SMALL_SEARCH
    )
    expected = [
        {"days_left": 5 - step, "est_progress": 0.6 - 0.1 * step / 4}
        for step in range(5)
    ]
    assert_same_rows(forecast_df, expected)


def test_plain_forecast_matches_reference_and_reports_rejections(
    spark, awkward_dir, tmp_path, plain
):
    forecast_df = forecasts.forecast_plain(
        spark, awkward_dir, tmp_path, space=SMALL_SEARCH
    )
    assert_same_rows(forecast_df, only(plain, forecast_df.columns))
    rejected_df = spark.read.parquet(
        f"{tmp_path}/reports/plain_rejected_requests.parquet"
    )
    assert to_sorted_tuples(rejected_df, "request_id") == [
        (request_id,) for request_id in range(11, 20)
    ]


def test_membership_forecast_matches_reference_and_reports_rejections(
    spark, awkward_dir, tmp_path, with_members
):
    assert {row["from_donor"] for row in with_members} == {True, False}
    forecast_df = forecasts.forecast_membership(
        spark, awkward_dir, tmp_path, space=SMALL_SEARCH
    )
    assert_same_rows(forecast_df, only(with_members, forecast_df.columns))
    rejected_df = spark.read.parquet(
        f"{tmp_path}/reports/membership_rejected_requests.parquet"
    )
    assert to_sorted_tuples(rejected_df, "request_id", "reason")[:2] == [
        (8, "lacks_donor"),
        (11, "unknown_run"),
    ]


def test_stored_models_reproduce_forecast(spark, awkward_dir, tmp_path, with_members):
    models.fitted_models(spark, awkward_dir, tmp_path, SMALL_SEARCH)
    forecast_df = forecasts.forecast_from_stored_models(spark, awkward_dir, tmp_path)
    assert_same_rows(forecast_df, only(with_members, forecast_df.columns))


def test_cross_validated_forecast_uses_the_best_degree(
    spark, awkward_dir, with_members
):
    best_models = {}
    for request_id, training_set in brute_force.load_training_sets(awkward_dir).items():
        cv_scores = [
            (rmse, degree)
            for degree in range(1, 7)
            if (rmse := training_set.cv_rmse(degree))
        ]
        best_models[request_id] = training_set.fit(
            min(cv_scores)[1] if cv_scores else 3
        )
    expected = []
    for day in with_members:
        model = best_models[day["request_id"]]
        adjustment = (model(day["elapsed"]) - day["est_progress"]) * day["issue_size"]
        estimate = {
            "degree": model.degree(),
            "est_cum_tickets": day["est_cum_tickets"] + adjustment,
        }
        expected.append(
            {key: day[key] for key in ("request_id", "days_left")} | estimate
        )
    assert_same_rows(
        forecasts.forecast_cross_validated(spark, awkward_dir, 6), expected
    )


def test_editions_on_sale_forecast_matches_explicit_requests(
    spark, awkward_dir, tmp_path
):
    query = f"""
        SELECT max(game_id), 'national', d.campaign, d.issue_size,
               strftime(d.draw_date, '%d/%m/%Y'), training
        FROM ({peers_sql.DERIVED_REQUESTS}) d
        JOIN raffle_editions USING (product_id, edition, campaign) GROUP BY ALL
    """
    requests = [row.values() for row in to_records(run_sql(awkward_dir, query))]
    reference_dir = write_tables(
        tmp_path, **awkward.tables() | {"forecast_requests": requests}
    )
    forecast_df = forecasts.forecast_editions_on_sale(
        spark, awkward_dir, space=SMALL_SEARCH
    )
    assert_same_rows(
        forecast_df,
        only(brute_force.forecast(reference_dir, membership=True), forecast_df.columns),
    )


def test_forecast_with_total_progress_label(spark, awkward_dir):
    forecast_df = forecasts.forecast_total_progress(spark, awkward_dir, SMALL_SEARCH)
    expected = brute_force.forecast(
        awkward_dir, membership=False, label="progress_total"
    )
    assert_same_rows(forecast_df, only(expected, forecast_df.columns))


def test_uplift_is_added_to_total_once(spark, awkward_dir):
    forecast_df = forecasts.forecast_final_days_uplift(
        spark, awkward_dir, 100, SMALL_SEARCH
    )
    expected = brute_force.forecast(awkward_dir, membership=True, uplift=100)
    assert_same_rows(forecast_df, only(expected, forecast_df.columns))


def test_bands_use_interpolated_residual_quantiles_per_stage(spark, awkward_dir, plain):
    residuals = defaultdict(list)
    for request_id, training_set in brute_force.load_training_sets(awkward_dir).items():
        for x, error in zip(
            training_set.x, training_set.errors(training_set.model(SMALL_SEARCH))
        ):
            residuals[request_id, min(int(10 * x), 9)].append(error)
    expected = []
    for day in plain:
        errors = residuals[day["request_id"], min(int(10 * day["elapsed"]), 9)]
        low, high = (
            (
                day["est_cum_tickets"] + day["issue_size"] * np.quantile(errors, q)
                if errors
                else None
            )
            for q in (0.1, 0.9)
        )
        expected.append(
            {**day, "points": len(errors), "low_tickets": low, "high_tickets": high}
        )
    assert {0, 1, 2} <= {day["points"] for day in expected}
    bands_df = forecasts.forecast_bands(spark, awkward_dir, SMALL_SEARCH)
    assert_same_rows(bands_df, only(expected, bands_df.columns))


def test_monotone_forecast_matches_isotonic_max_min_formula(spark, awkward_dir):
    days_by_request = group_records(
        run_sql(awkward_dir, forecasts_sql.FORECAST_DAYS), "request_id"
    )
    expected = []
    for request_id, training_set in brute_force.load_training_sets(awkward_dir).items():
        knots, knot_indices = np.unique(training_set.x, return_inverse=True)
        sums, counts = (
            np.r_[0, np.bincount(knot_indices, w).cumsum()]
            for w in (training_set.y, None)
        )
        fitted_values = [
            (
                (sums[k + 1 :] - sums[: k + 1, None])
                / (counts[k + 1 :] - counts[: k + 1, None])
            )
            .min(axis=1)
            .max()
            for k in range(len(knots))
        ]
        previous_total = 0
        for day in sorted(days_by_request[request_id], key=lambda day: day["elapsed"]):
            day["est_progress"] = np.interp(day["elapsed"], knots, fitted_values)
            day["est_cum_tickets"] = day["est_progress"] * day["issue_size"]
            day["est_daily_tickets"] = day["est_cum_tickets"] - previous_total
            previous_total = day["est_cum_tickets"]
            expected.append(day)
    forecast_df = forecasts.monotone_forecast(spark, awkward_dir)
    assert_same_rows(forecast_df, only(expected, forecast_df.columns))


def test_actuals_are_matched_by_date(spark, awkward_dir, with_members):
    sales = group_records(
        run_sql(awkward_dir, sales_sql.DAILY_SALES_TOTALS), "campaign"
    )
    expected = []
    for day in with_members:
        tickets_by_date = {
            row["sale_date"]: row["tickets"] for row in sales[day["campaign"]]
        }
        if day["run_name"] == "national" and day["forecast_date"] <= max(
            tickets_by_date
        ):
            cum_tickets = sum(
                n
                for sale_date, n in tickets_by_date.items()
                if sale_date <= day["forecast_date"]
            )
            actuals = {
                "actual_tickets": tickets_by_date.get(day["forecast_date"], 0),
                "actual_cum_tickets": cum_tickets,
                "cum_error": day["est_cum_tickets"] - cum_tickets,
            }
            expected.append(day | actuals)
    comparison_df = outlooks.forecast_vs_actual(spark, awkward_dir, SMALL_SEARCH)
    assert_same_rows(comparison_df, only(expected, comparison_df.columns))


def test_sellout_outlook_matches_reference(spark, awkward_dir, with_members):
    tickets_sold = defaultdict(int)
    for row in to_records(run_sql(awkward_dir, models_sql.RUN_CURVES)):
        tickets_sold[row["run_name"], row["campaign"]] += row["tickets"]
    expected = []
    for *earlier_days, last_day in group_records(with_members, "request_id").values():
        days, issue_size, final_tickets = (
            [*earlier_days, last_day],
            last_day["issue_size"],
            last_day["est_cum_tickets"],
        )
        sold_out_dates = [
            day["forecast_date"] for day in days if day["est_cum_tickets"] >= issue_size
        ]
        outlook = {
            "sold_so_far": tickets_sold[last_day["run_name"], last_day["campaign"]],
            "est_final_tickets": final_tickets,
            "est_final_share": final_tickets / issue_size if issue_size else None,
            "sellout_date": min(sold_out_dates, default=None),
            "falling_days": sum(day["est_daily_tickets"] < 0 for day in days),
        }
        expected.append(last_day | outlook)
    outlook_df = outlooks.sellout_outlook(spark, awkward_dir, SMALL_SEARCH)
    assert_same_rows(outlook_df, only(expected, outlook_df.columns))


def test_monthly_revenue_counts_each_campaign_once(spark, awkward_dir, with_members):
    catalog = to_records(run_sql(awkward_dir, sales_sql.USABLE_CAMPAIGNS))
    unit_prices = {row["campaign"]: row["unit_price"] for row in catalog}
    days_by_month = defaultdict(list)
    for day in get_latest_forecasts(with_members, "national"):
        month = day["forecast_date"].replace(day=1)
        days_by_month[month].append((day["campaign"], day["est_daily_tickets"]))
    expected = [
        {
            "forecast_month": month,
            "campaigns": len(dict(days)),
            "campaign_days": len(days),
            "unpriced_campaigns": sum(
                unit_prices[campaign] is None for campaign in dict(days)
            ),
            "est_tickets": sum(tickets for _, tickets in days),
            "est_revenue": sum(
                tickets * float(unit_prices[campaign] or 0)
                for campaign, tickets in days
            ),
        }
        for month, days in days_by_month.items()
    ]
    assert_same_rows(
        outlooks.monthly_revenue_forecast(spark, awkward_dir, SMALL_SEARCH), expected
    )


def test_implied_physical_sales_equal_national_minus_digital(
    spark, awkward_dir, with_members
):
    national, digital = (
        {
            (day["campaign"], day["forecast_date"]): day
            for day in get_latest_forecasts(with_members, run_name)
        }
        for run_name in ("national", "digital")
    )
    pairs = [(national[key], digital[key]) for key in national.keys() & digital.keys()]
    expected = [
        {
            "campaign": national_row["campaign"],
            "forecast_date": national_row["forecast_date"],
            "national_request_id": national_row["request_id"],
            "digital_request_id": digital_row["request_id"],
            "national_cum_tickets": national_row["est_cum_tickets"],
            "digital_cum_tickets": digital_row["est_cum_tickets"],
            "physical_cum_tickets": national_row["est_cum_tickets"]
            - digital_row["est_cum_tickets"],
            "physical_daily_tickets": national_row["est_daily_tickets"]
            - digital_row["est_daily_tickets"],
        }
        for national_row, digital_row in pairs
    ]
    assert_same_rows(
        outlooks.implied_physical_forecast(spark, awkward_dir, SMALL_SEARCH), expected
    )


def test_anchored_forecast_matches_hand_computed_values(spark, tmp_path):
    forecast_df = forecasts.anchored_forecast(
        spark, write_two_campaigns(tmp_path, own_members=0), SMALL_SEARCH
    )
    columns = (
        "days_left",
        "is_actual",
        "model_cum_tickets",
        "est_cum_tickets",
        "est_daily_tickets",
    )
    expected = [(5, True, 20, 20, 20), (4, True, 43, 40, 20), (3, True, 63, 47, 7)]
    expected += [(2, False, 88, 72, 25), (1, False, 108, 92, 20)]
    assert_same_rows(forecast_df, [dict(zip(columns, day)) for day in expected])


def test_anchored_forecast_forward_fills_totals_on_days_without_sales(
    spark, awkward_dir, with_members
):
    sales = to_records(run_sql(awkward_dir, models_sql.RUN_CURVES))
    expected = []
    for days in group_records(with_members, "request_id").values():
        campaign_sales = [
            row
            for row in sales
            if all(row[k] == days[0][k] for k in ("run_name", "campaign"))
        ]
        tickets_by_day = {row["days_left"]: row["tickets"] for row in campaign_sales}
        total = 0.0
        for day in days:
            is_actual = day["days_left"] >= min(tickets_by_day)
            daily = (
                float(tickets_by_day.get(day["days_left"], 0))
                if is_actual
                else day["est_daily_tickets"]
            )
            total += daily
            model_fields = {
                "is_actual": is_actual,
                "model_cum_tickets": day["est_cum_tickets"],
            }
            expected.append(
                day
                | model_fields
                | {"est_cum_tickets": total, "est_daily_tickets": daily}
            )
    forecast_df = forecasts.anchored_forecast(spark, awkward_dir, SMALL_SEARCH)
    assert_same_rows(forecast_df, only(expected, forecast_df.columns))


def test_backtest_matches_point_in_time_forecasts(spark, awkward_dir, tmp_path):
    rows = to_records(
        forecasts.forecast_method_comparison(spark, awkward_dir, space=SMALL_SEARCH)
    )
    backtested_editions = {(row["product_id"], row["edition"]) for row in rows}
    assert backtested_editions == {
        (1, 3),
        (1, 4),
        (1, 7),
        (2, 3),
        (2, 4),
        (3, 3),
        (3, 4),
        (3, 8),
    }

    campaign = awkward.campaign_name(2, 4)
    close_date = awkward.CLOSE_DATES[3]
    tables = awkward.tables()
    curve = group_records(
        run_sql(awkward_dir, curves_sql.NATIONAL_SALES_CURVES), "campaign"
    )[campaign]
    cutoff_row = min(
        (row for row in curve if row["elapsed"] <= 0.5),
        key=lambda row: row["days_left"],
    )
    cutoff_date = close_date - timedelta(cutoff_row["days_left"])

    def is_visible_to_backtest(feed_row: tuple) -> bool:
        return (
            feed_row[0] != 204 or date(*map(int, feed_row[2].split("-"))) <= cutoff_date
        )

    truncated_feeds = {
        feed: filter(is_visible_to_backtest, tables[feed])
        for feed in ("physical_feed", "digital_feed")
    }
    request = (
        1,
        "national",
        campaign,
        cutoff_row["issue_size"],
        "2/9/2024",
        [awkward.campaign_name(2, 2), campaign],
    )
    folder = write_tables(
        tmp_path, **tables | truncated_feeds | {"forecast_requests": [request]}
    )
    days = brute_force.forecast(folder, True)
    training_set = brute_force.load_training_sets(folder)[1]
    last_day = days[-1]
    anchor_estimate = days[-cutoff_row["days_left"]]["est_cum_tickets"]
    _, cv_degree = min(
        (rmse, degree)
        for degree in range(1, 8)
        if (rmse := training_set.cv_rmse(degree))
    )

    def estimate_with_degree(degree: int) -> tuple[int, float]:
        adjustment = (
            training_set.fit(degree)(1) - last_day["est_progress"]
        ) * last_day["issue_size"]
        return degree, last_day["est_cum_tickets"] + adjustment

    estimates = {
        "searched": (last_day["degree"], last_day["est_cum_tickets"]),
        "anchored": (
            last_day["degree"],
            last_day["est_cum_tickets"] - anchor_estimate + cutoff_row["cum_total"],
        ),
        "cross_validated": estimate_with_degree(cv_degree),
        "cubic": estimate_with_degree(3),
    }
    actual = sum(row["tickets"] for row in curve)
    abs_errors = [abs(estimate - actual) for _, estimate in estimates.values()]
    expected = [
        {
            "method": method,
            "degree": degree,
            "sold_so_far": cutoff_row["cum_total"],
            "error": estimate - actual,
            "place": 1
            + sum(
                abs_error < abs(estimate - actual) - 0.001 for abs_error in abs_errors
            ),
        }
        for method, (degree, estimate) in estimates.items()
    ]
    assert_same_rows(
        [row for row in rows if (row["campaign"], row["pct"]) == (campaign, 50)],
        expected,
    )
