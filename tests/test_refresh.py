"""Test the refresh and standard reports end to end on the worked example, from CSV input to tables and exports."""

import datetime
from pathlib import Path

import pytest

from sellthrough.plans import refresh
from sellthrough.plans.publishing import Destination
from sellthrough.reports.coverage import check_coverage, preview
from sellthrough.reports.new_customers import month_columns
from sellthrough.reports.rankings import top_sellers
from sellthrough.reports.selling_days import selling_days
from sellthrough.sources.stores import ParquetStore
from tests import worked_example as example
from tests.awkward_data import write_tables
from tests.support import assert_same_rows, data_file_mtimes


def make_destination(spark, base_dir: Path) -> Destination:
    return Destination(
        ParquetStore(spark, str(base_dir / "tables")), str(base_dir / "exports")
    )


def assert_example_is_published(destination: Destination) -> None:
    for name, rows in example.REPORTS.items():
        assert_same_rows(destination.tables.read(name), rows)
    for name, rows in example.RANKINGS.items():
        assert_same_rows(
            destination.tables.read(name).select(*example.RANKING_COLUMNS), rows
        )
    assert (
        month_columns(destination.tables.read("new_customers")) == example.MATRIX_MONTHS
    )
    assert_same_rows(refresh.control_totals(destination), example.CONTROL_TOTALS)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Destination:
    base_dir = tmp_path_factory.mktemp("refresh")
    destination = make_destination(spark, base_dir)
    refresh.refresh(*example.write_input_files(base_dir), destination)
    return destination


@pytest.fixture(scope="module")
def base_tables(published):
    return published.tables.read("sales"), published.tables.read("distributors")


def test_reports_match_hand_computed_results(published):
    assert_example_is_published(published)


def test_spreadsheet_export_is_one_sorted_and_fully_quoted_file(published):
    (export_file,) = data_file_mtimes(published.selling_days_folder)
    rows = [
        ";".join(f'"{"" if v is None else v}"' for v in row)
        for row in example.REPORTS["selling_days"]
    ]
    header = '"Distribuidor";"Ano|Mês";"Dias Totais";"Dias com Venda";"Dias sem Venda"'
    assert export_file.read_text(encoding="utf-8").splitlines() == [header, *rows]


def test_coverage_previews_both_tables_and_lists_months(base_tables):
    coverage = check_coverage(*base_tables)
    date_bounds = (datetime.date(2023, 2, 10), datetime.date(2024, 5, 4))
    months = [(2023, 2), (2024, 1), (2024, 2), (2024, 4), (2024, 5)]
    assert coverage.first_months == [
        (*month, position, *date_bounds)
        for position, month in enumerate(months, start=1)
    ]
    assert (len(coverage.sales_preview), len(coverage.distributors_preview)) == (13, 6)
    assert "Fabi" in str(coverage) and "Idle" in str(coverage)


def test_preview_returns_distinct_rows_despite_many_leading_duplicates(spark):
    assert (
        len(
            set(
                preview(
                    spark.range(5030, numPartitions=1).selectExpr(
                        "greatest(id, 5000) AS id"
                    )
                )
            )
        )
        == 20
    )


def test_selling_days_can_count_unmatched_distributors(base_tables):
    unmatched_df = selling_days(*base_tables, count_unmatched=True).filter(
        "distributor IS NULL"
    )
    assert_same_rows(unmatched_df, [(None, "2024|04", 30, 1, 29)])


def test_rankings_can_be_grouped_by_year_or_distributor(base_tables):
    february_leaders = top_sellers(*base_tables, ["month"], n=1, by_year=True).filter(
        "period = 2"
    )
    assert_same_rows(
        february_leaders.select("sale_year", "seller", "revenue"),
        [(2023, "Ana", 10.0), (2024, "Bia", 30.0)],
    )
    distributor_leaders = top_sellers(
        *base_tables, ["year"], n=1, per_distributor=True
    ).filter("period = 2024")
    expected = {
        "South": "Caio",
        "North": "Bia",
        None: "Eva",
        "East": "Davi",
        "West": "Davi",
    }
    assert_same_rows(
        distributor_leaders.select("distributor", "seller"), expected.items()
    )


def test_legacy_layout_profile_uses_portuguese_names(spark, tmp_path):
    files = {
        "sales_csv_lines": example.SALES_FILE,
        "distributor_csv_lines": example.DISTRIBUTORS_FILE,
    }
    lines = {
        name: [(1, *line) for line in enumerate(text.splitlines(), 1)]
        for name, text in files.items()
    }
    profile_rows = refresh.run_legacy_layout_refresh(
        spark, write_tables(tmp_path, **lines)
    ).collect()
    profile = {row[:2]: row[2:] for row in profile_rows}
    assert len(profile) == 6 + 2 + 2 * 6 + 2 * 5 + 3 * 5
    assert profile["vendas", 4] == ("NM_VENDEDOR", 13, 12, 6) and profile[
        "vendas", 6
    ] == ("VL_VENDA", 13, 11, 10)
    assert (
        profile["q1_novos_clientes_pivot", 1]
        == profile["novos_clientes", 1]
        == ("NM_DISTRIBUICAO", 6, 5, 4)
    )
    assert profile["q1_novos_clientes_pivot", 3] == ("2023|02", 6, 6, 2)
    assert profile["q2_dias_vendas_distribuidores", 1] == ("Distribuidor", 8, 7, 4)
    assert profile["q2_dias_vendas_distribuidores", 2] == ("Ano|Mês", 8, 8, 5)
    assert profile["ranking_trimestral", 2] == ("Quarter", 9, 9, 2)


def test_refresh_fails_at_ingestion_when_input_is_missing(spark, tmp_path):
    destination = make_destination(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        refresh.resume_refresh(destination)
    with pytest.raises(refresh.RefreshError, match="ingestion"):
        refresh.refresh(
            str(tmp_path / "none.csv"), str(tmp_path / "neither.csv"), destination
        )
    assert not data_file_mtimes(tmp_path)
