"""Round-trip tests for file, catalog and JDBC sources."""

import gzip
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from salescurve.plans import extracts, extracts_sql
from salescurve.sources.csv_files import read_csv, write_csv
from salescurve.sources.database import Database
from salescurve.sources.inputs import Inputs, SourceSystem, CatalogSource
from salescurve.sources.outputs import Outputs, load_csv_table
from salescurve.sources.schemas import (
    DATE,
    DOUBLE,
    INPUT_SCHEMAS,
    LOCAL_TIME,
    LONG,
    MONEY,
    STRING,
    MissingColumnsError,
    build_schema,
)
from salescurve.sources.scratch import get_checkpoint_dir
from tests.support import assert_matches_sql, make_df, settings, to_sorted_tuples

SALE_SCHEMA = build_schema(name=STRING, tickets=LONG, revenue=MONEY, day=DATE)


def write_csv_file(directory: Path, text: str, filename: str = "sales.csv") -> str:
    (directory / filename).write_bytes(text.encode())
    return str(directory / filename)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Generate random strings from characters that CSV writers and readers treat specially.
    rng, alphabet = random.Random(3), '"",,\\\n\r\t #\0\ufeff\u2028ñ🚗a'
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)]
    texts += ["null", "NULL", "\\N", '""', "x" * 100_000]
    rows = [(text, number, text) for number, text in enumerate(texts)]
    schema = build_schema(first=STRING, number=LONG, last=STRING)
    write_csv(make_df(spark, rows, schema), f"{tmp_path}/out")
    assert to_sorted_tuples(read_csv(spark, f"{tmp_path}/out", schema)) == sorted(rows)


def test_csv_round_trip_preserves_boundary_values(spark, tmp_path):
    schema = build_schema(a=LONG, b=MONEY, c=DOUBLE, d=DATE, e=LOCAL_TIME)
    rows = [
        (
            -(2**63),
            Decimal("-0.01"),
            1e-300,
            date.min,
            datetime(2024, 3, 10, 2, 30, 0, 1),
        ),
        (
            2**63 - 1,
            Decimal("9" * 36 + ".99"),
            0.1 + 0.2,
            date.max,
            datetime(2025, 1, 1),
        ),
        (None,) * 5,
    ]
    write_csv(make_df(spark, rows, schema), f"{tmp_path}/out")
    assert to_sorted_tuples(read_csv(spark, f"{tmp_path}/out", schema)) == rows


def test_csv_round_trip_preserves_training_lists(spark, awkward_dir, tmp_path):
    df = Inputs(spark, awkward_dir).requests()
    write_csv(df, f"{tmp_path}/out")
    assert to_sorted_tuples(
        read_csv(spark, f"{tmp_path}/out", df.schema)
    ) == to_sorted_tuples(df)


def test_empty_export_includes_header(spark, tmp_path):
    write_csv(make_df(spark, [], SALE_SCHEMA), f"{tmp_path}/out")
    assert to_sorted_tuples(read_csv(spark, f"{tmp_path}/out", SALE_SCHEMA)) == []


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    text = '\ufeffday,extra,revenue,name,tickets\r\n2024-3-1,x,1.500,"",2\r\n'
    df = read_csv(spark, write_csv_file(tmp_path, text), SALE_SCHEMA)
    assert to_sorted_tuples(df) == [(None, 2, Decimal("1.50"), date(2024, 3, 1))]


@pytest.mark.parametrize("end", ["\r\n", "\n", "\r"])
def test_embedded_newlines_are_preserved_with_any_line_terminator(spark, tmp_path, end):
    text = end.join(["a,b", '1,"x\r\ny"', '2,"x\ny"', '3,"x\ry"', "4,plain", ""])
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    for path in (write_csv_file(tmp_path, text), f"{tmp_path}/packed.csv.gz"):
        df = read_csv(spark, path, build_schema(a=LONG, b=STRING))
        assert to_sorted_tuples(df) == [
            (1, "x\r\ny"),
            (2, "x\ny"),
            (3, "x\ry"),
            (4, "plain"),
        ]


def test_single_line_mode_splits_file_into_partitions(spark, tmp_path):
    lines = "".join(f'{key}," ""#{key}"",\\ ",\r\n' for key in range(3000))
    schema = build_schema(c=STRING, a=LONG, b=STRING)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_csv(
            spark,
            write_csv_file(tmp_path, f'a,"b",c\r\n{lines}'),
            schema,
            multiline=False,
        )
        assert df.rdd.getNumPartitions() > 4
        assert to_sorted_tuples(df) == [
            (None, key, f' "#{key}",\\ ') for key in range(3000)
        ]


@pytest.mark.parametrize(
    ("faulty", "complaint"), [('x,"y\nz,w"\n', "left open"), ("x,y,z\n", "MALFORMED")]
)
def test_single_line_mode_rejects_malformed_records(spark, tmp_path, faulty, complaint):
    path = write_csv_file(tmp_path, f"a,b\n{faulty}")
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, path, build_schema(a=STRING), multiline=False).collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, multiline):
    write_csv_file(tmp_path, "a,b\n1,2\n", "first.csv")
    write_csv_file(tmp_path, "b,a\n2,1\n", "second.csv")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path), build_schema(a=LONG, b=LONG), multiline
        ).collect()


@pytest.mark.parametrize(
    ("faulty", "complaint"),
    [
        ("name,tickets,day\nb,1,2024-01-01\n", "lacks the columns: revenue"),
        ("name,tickets,revenue,day\nb,1.5,1,2024-01-01\n", "tickets needs bigint"),
        ("name,tickets,revenue,day\nb,1,1.005,2024-01-01\n", "revenue needs decimal"),
        ("name,tickets,revenue,day\nb,1,1,2024-02-30\n", "day needs date"),
    ],
)
def test_failed_load_leaves_table_unchanged(spark, tmp_path, faulty, complaint):
    valid_path = write_csv_file(
        tmp_path, "name,tickets,revenue,day\na,1,2.5,2024-1-1\n", "good.csv"
    )
    load_csv_table(spark, valid_path, "day", SALE_SCHEMA, "loaded_sales")
    with pytest.raises(Exception, match=complaint):
        load_csv_table(
            spark, write_csv_file(tmp_path, faulty), "day", SALE_SCHEMA, "loaded_sales"
        )
    assert to_sorted_tuples(spark.table("loaded_sales")) == [
        ("a", 1, Decimal("2.50"), date(2024, 1, 1))
    ]


def test_load_succeeds_despite_partial_output_from_interrupted_loads(spark, tmp_path):
    spark.sql(f"CREATE DATABASE stopped LOCATION '{tmp_path}/home'")
    for table_dir in ("sales", "sales.a", "sales.b"):
        (tmp_path / "home" / table_dir / "_temporary").mkdir(parents=True)
        write_csv_file(tmp_path / "home" / table_dir, "cut off", "part-0.parquet")
    for tickets in (1, 2, 3):
        path = write_csv_file(
            tmp_path, f"name,tickets,revenue,day\na,{tickets},,2024-1-1\n"
        )
        load_csv_table(spark, path, "day", SALE_SCHEMA, "stopped.sales")
        assert to_sorted_tuples(spark.table("stopped.sales")) == [
            ("a", tickets, None, date(2024, 1, 1))
        ]


def test_date_column_must_have_date_type(spark):
    with pytest.raises(ValueError, match="name as a date"):
        load_csv_table(spark, "unread.csv", "name", SALE_SCHEMA, "unwritten")


def test_extract_reads_from_warehouse_table(spark, awkward_dir, tmp_path):
    purchases_df = Inputs(spark, awkward_dir).table("purchases")
    for _ in range(2):
        Outputs(str(tmp_path), "default").replace_table("purchases", purchases_df)
    df = extracts.digital_sales_extract(spark, CatalogSource("default"))
    assert_matches_sql(df, awkward_dir, extracts_sql.DIGITAL_SALES_EXTRACT)


@pytest.fixture(scope="module")
def database_url(spark, awkward_dir) -> str:
    """Create an in-memory Derby database in the Spark session's JVM and return its JDBC URL."""
    null_log_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_log_method)
    url = "jdbc:derby:memory:ledgers"
    inputs = Inputs(spark, awkward_dir)
    for name in (
        "raffle_editions",
        "product_filters",
        "ledger_a_tickets",
        "ledger_a_receipts",
    ):
        inputs.table(name).write.jdbc(f"{url};create=true", name)
    inputs.table("ledger_b_tickets").limit(0).write.jdbc(url, "no_tickets")
    return url


@pytest.mark.parametrize("connections", [1, 7])
def test_partitioned_jdbc_read_returns_each_row_once(
    spark, awkward_dir, database_url, connections
):
    df = extracts.pull_sold_tickets(
        spark, Database(database_url, connections=connections)
    )
    assert_matches_sql(df, awkward_dir, extracts_sql.PULL_SOLD_TICKETS)


def test_jdbc_partitions_are_balanced_despite_skewed_draw(spark, database_url):
    rows = [(8 * number, 1, 1, 1) for number in range(4000)]
    rows += [
        (number, draw, 1, 1)
        for draw in range(-200, 200)
        for number in (None, -(2**63), 1, 2)
    ]
    make_df(spark, rows, INPUT_SCHEMAS["ledger_b_tickets"]).write.jdbc(
        database_url, "ledger_b_tickets"
    )
    df = Inputs(spark, Database(database_url)).table("ledger_b_tickets")
    assert Counter(to_sorted_tuples(df)) == Counter(rows)
    (max_partition_rows,) = to_sorted_tuples(
        df.groupBy(spark_partition_id()).count(), "count"
    )[-1]
    assert max_partition_rows < 1.2 * len(rows) / 8


def test_jdbc_read_returns_only_rows_matching_keys_and_filters(
    spark, awkward_dir, database_url
):
    table = "ledger_a_tickets"
    draws_df = make_df(
        spark, [(11,), (25,), (25,), (77,), (500,), (None,)], "draw_no long"
    )
    source = Database(database_url, keys_per_read=3)
    df = source.read_matching(
        spark, table, INPUT_SCHEMAS[table], draws_df, {"status": (1, 6)}
    )
    expected_sql = f"FROM {table} WHERE draw_no IN (11, 25, 77) AND status IN (1, 6)"
    assert_matches_sql(df, awkward_dir, expected_sql)
    assert source.read_matching(
        spark, table, INPUT_SCHEMAS[table], draws_df.limit(0), {}
    ).isEmpty()


def test_jdbc_read_does_not_shift_timestamps(spark, awkward_dir, database_url):
    df = Inputs(spark, Database(database_url)).table("ledger_a_receipts")
    assert_matches_sql(df, awkward_dir, "FROM ledger_a_receipts")


def test_reads_empty_jdbc_table_through_name_mapping(spark, database_url):
    source = SourceSystem(
        Database(database_url), tables={"ledger_b_tickets": "no_tickets"}
    )
    assert to_sorted_tuples(Inputs(spark, source).table("ledger_b_tickets")) == []


def test_extraction_fails_before_writing_if_a_column_is_missing(
    spark, awkward_dir, tmp_path
):
    purchases_df = Inputs(spark, awkward_dir).table("purchases")
    purchases_df.drop("tag").write.parquet(f"{tmp_path}/purchases.parquet")
    source = dict.fromkeys(INPUT_SCHEMAS, awkward_dir) | {"purchases": tmp_path}
    with pytest.raises(MissingColumnsError, match="tag"):
        extracts.extract_run(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_extraction_clears_partial_output_from_interrupted_run(
    spark, awkward_dir, tmp_path
):
    partial_output_dir = tmp_path / "digital_extract.csv"
    partial_output_dir.mkdir()
    write_csv_file(partial_output_dir, 'product_id,edition\n1,"cut off')
    totals_df = extracts.extract_run(spark, awkward_dir, tmp_path)
    assert_matches_sql(totals_df, awkward_dir, extracts_sql.EXTRACT_RUN)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
