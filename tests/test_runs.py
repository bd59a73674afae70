"""End-to-end tests for scheduled runs, from input files to published tables."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from salescurve import cli
from salescurve.sources.csv_files import write_csv
from salescurve.sources.inputs import Inputs
from salescurve.sources.schemas import INPUT_SCHEMAS
from tests import brute_force
from tests.brute_force import only
from tests.support import assert_same_rows, group_records, to_sorted_tuples


def test_forecast_runs_apply_name_mappings_and_per_run_config(
    spark, awkward_dir, tmp_path
):
    physical_df = (
        Inputs(spark, awkward_dir).table("physical_feed").replace("Membresias", "Club")
    )
    column_mapping = {"sale_date": "Fecha de venta", "tickets": "no. boletos"}
    write_csv(physical_df.withColumnsRenamed(column_mapping), f"{tmp_path}/ventas.csv")
    configs = {
        "names": {
            "tables": {"physical_feed": "ventas"},
            "columns": {"physical_feed": column_mapping},
        },
        "runs": {
            "national": {"channel": "Club", "uplift": 9},
            "digital": {"label": "progress_total", "membership": False},
        },
    }
    digital_df = (
        Inputs(spark, awkward_dir).table("digital_feed").replace("Membresias", "Club")
    )
    digital_df.write.parquet(f"{tmp_path}/digital_feed.parquet")
    options = (
        "--fractions 0.2 0.14 0.22 --seeds 5 --max-degree 7 --target-r2 0.98".split()
    )
    options += [
        "--table",
        f"physical_feed=csv:{tmp_path}",
        "--table",
        f"digital_feed={tmp_path}",
    ]
    for name, config in configs.items():
        (tmp_path / name).write_text(json.dumps(config))
        options += [f"--{name}", str(tmp_path / name)]
    cli.main(
        [
            "forecast_runs",
            "--source",
            awkward_dir,
            *options,
            "--result",
            f"{tmp_path}/result",
        ]
    )

    national_rows = group_records(
        brute_force.forecast(awkward_dir, True, uplift=9), "run_name"
    )["national"]
    rows_by_run = group_records(
        brute_force.forecast(awkward_dir, False, "progress_total"), "run_name"
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(
        result_df, only(national_rows + rows_by_run["digital"], result_df.columns)
    )


def test_cli_applies_options_and_table_source_override(spark, awkward_dir, tmp_path):
    write_csv(
        Inputs(spark, awkward_dir).requests(["digital"]),
        f"{tmp_path}/forecast_requests.csv",
    )
    options = (
        "--places 2 --fractions 0.2 0.3 --seeds 2 --max-degree 1 --target-r2 2".split()
    )
    source_args = [
        "--source",
        awkward_dir,
        "--table",
        f"forecast_requests=csv:{tmp_path}",
    ]
    cli.main(
        ["model_selection", *source_args, *options, "--result", f"{tmp_path}/result"]
    )
    result_df = spark.read.parquet(f"{tmp_path}/result").where(col("place") == 2)
    assert to_sorted_tuples(result_df, "request_id", "degree", "rounds_run") == [
        (3, 1, 2),
        (5, 1, 2),
        (7, 1, 2),
    ]


def test_cli_writes_to_destination(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        ["catalog_extract", "--source", awkward_dir, "--destination", str(tmp_path)]
    )
    assert "unit_price" in capsys.readouterr().out
    assert list(Path(tmp_path, "catalog_extract.csv").glob("*.csv"))
