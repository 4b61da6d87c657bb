"""Tests that each job runs standalone from the CLI against the given paths."""

import datetime

import pytest

from sellthrough import catalog
from sellthrough.cli import main
from sellthrough.schemas import SALES_FEED_SCHEMA
from tests import worked_example as example
from tests.support import assert_same_rows, data_file_mtimes, make_df


def run(*args: str, **options) -> None:
    main([*args, *(f"--{option}={value}" for option, value in options.items())])


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    """Create a directory with the worked example's files, a warehouse ingested from them, and a one-message feed."""
    base_dir = tmp_path_factory.mktemp("site")
    sales_path, register_path = example.write_input_files(base_dir)
    run("ingest-sales", sales=sales_path, warehouse=base_dir / "warehouse")
    run(
        "ingest-distributors",
        distributors=register_path,
        warehouse=base_dir / "warehouse",
    )
    message = (1, datetime.datetime(2024, 6, 2), "01/06/2024", 1, 555, "Ana", 1.0, 3.0)
    make_df(SALES_FEED_SCHEMA, [message]).write.parquet(str(base_dir / "feed"))
    return base_dir


def test_publish_single_report(spark, site):
    run(
        "publish",
        "selling-days",
        warehouse=site / "warehouse",
        exports=site / "exports",
    )
    assert_same_rows(
        spark.read.parquet(str(site / "warehouse/selling_days")),
        example.REPORTS["selling_days"],
    )


def test_tables_support_portuguese_names(spark, site, tmp_path):
    run(
        "ingest-distributors",
        "--portuguese",
        distributors=site / "register.csv",
        warehouse=tmp_path,
    )
    assert spark.read.parquet(str(tmp_path / "distribuidores")).columns == [
        "COD_DISTRIBUICAO",
        "NM_DISTRIBUICAO",
    ]


def test_exports_support_portuguese_or_custom_names(spark, small, tmp_path):
    paths = {"data": small, "warehouse": tmp_path / "tables", "exports": tmp_path}
    run("publish", "new-customers", "--portuguese", **paths)
    run("publish", "selling-days", "--portuguese", "--days-export=dias", **paths)
    assert spark.read.parquet(str(tmp_path / "q1_novos_clientes_pivot")).columns[
        :2
    ] == ["NM_DISTRIBUICAO", "CLIENTE"]
    assert len(data_file_mtimes(tmp_path / "dias")) == 1


def test_query_reads_ingested_tables(spark, site, tmp_path):
    run("query", "selling_days", warehouse=site / "warehouse", output=tmp_path / "days")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "days")), example.REPORTS["selling_days"]
    )
    with pytest.raises(ValueError, match="sales_feed"):
        run("query", "feed_lateness", warehouse=site / "warehouse")


def test_withdraw_removes_stored_upload_by_path(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for customer, name in enumerate(["good.csv", "sent in error.csv"]):
        (tmp_path / "in" / name).write_text(
            f"header\n2024-01-05;1;{customer};Ana;1;2\n"
        )
    run("store-uploads", sales=tmp_path / "in", output=tmp_path / "out")
    run("withdraw", file=tmp_path / "in/sent in error.csv", output=tmp_path / "out")
    run("compact", table=tmp_path / "out/sales")
    assert [
        row.customer_id
        for row in spark.read.parquet(str(tmp_path / "out/sales")).collect()
    ] == [0]


def test_coverage_check_logs_results_without_modifying_tables(site, caplog):
    mtimes_before = data_file_mtimes(site / "warehouse")
    run("coverage", warehouse=site / "warehouse")
    assert "2023-02-10" in caplog.text and "North" in caplog.text
    assert data_file_mtimes(site / "warehouse") == mtimes_before


def test_quarantine_records_source_line_numbers(spark, site):
    run("quarantine", sales=site / "sales.csv", warehouse=site / "warehouse")
    quarantine_df = spark.read.parquet(str(site / "warehouse/sales_quarantine")).select(
        "line_no", "problems", "rejected"
    )
    expected = [
        (14, "amount", False),
        (16, "date", True),
        (17, "distributor_id", True),
        (18, "customer_id", True),
    ]
    assert_same_rows(quarantine_df, expected)


def test_rebuild_then_update_incremental_table(spark, site, tmp_path):
    run("rebuild", "sales", warehouse=site / "warehouse", output=tmp_path)
    run("update", "sales", load=site / "feed", output=tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 14


def test_stream_processes_available_input_and_stops(spark, site, tmp_path):
    run(
        "stream",
        "new-customers",
        inbox=site / "feed",
        output=tmp_path,
        warehouse=site / "warehouse",
    )
    assert [
        row.customer_id
        for row in spark.read.parquet(str(tmp_path / "new_customers")).collect()
    ] == [555]


def test_query_writes_result(spark, small, tmp_path):
    run("query", "column_profile", data=small, output=tmp_path / "profile")
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 6


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert catalog.discover_queries().keys() <= set(capsys.readouterr().out.split())


def test_missing_path_error_names_required_option(monkeypatch):
    for name in ("JDBC_URL", "DB_HOST"):
        monkeypatch.delenv(name, raising=False)
    with pytest.raises(SystemExit, match="--warehouse"):
        run("coverage")
