"""Tests for reading, archiving and exporting CSV files. The malformed lines are synthetic."""

from sellthrough.operators.cleaning import valid_sales
from sellthrough.quality.quarantine import find_invalid_lines
from sellthrough.schemas import (
    ARCHIVED_LINES_SCHEMA,
    DISTRIBUTORS_CSV_SCHEMA,
    SALES_CSV_SCHEMA,
)
from sellthrough.sources.csv_files import (
    export_csv,
    read_csv,
    read_export,
    read_export_records,
)
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.line_archive import (
    data_lines,
    read_numbered_lines,
    restore_files,
)
from tests.support import assert_same_rows, data_file_mtimes, make_df, settings


def test_read_csv_maps_fields_by_position_and_nulls_only_malformed_fields(
    spark, tmp_path
):
    lines = [
        "\ufeffNAME;CODE",
        '1;"a;\\"b\\""',
        "",
        "   ",
        "x; kept ",
        "3",
        '4;"";extra',
        "code;name",
    ]
    (tmp_path / "register.csv").write_text("\r\n".join(lines), encoding="utf-8")
    expected = [(1, 'a;"b"'), (None, " kept "), (3, None), (4, None), (None, "name")]
    assert_same_rows(read_csv(spark, str(tmp_path), DISTRIBUTORS_CSV_SCHEMA), expected)


def test_unbalanced_quote_does_not_affect_other_lines(spark, tmp_path):
    (tmp_path / "register.csv").write_text(
        'code;name\n1;"open\n2;fine\n3;clo"sed\n4;fine\n'
    )
    names = dict(read_csv(spark, str(tmp_path), DISTRIBUTORS_CSV_SCHEMA).collect())
    assert sorted(names) == [1, 2, 3, 4] and names[2] == names[4] == "fine"


def test_read_csv_splits_only_on_line_feed_and_tolerates_extra_fields(spark, tmp_path):
    lines = [
        "header",
        '2024-01-05;1;2;"A\rB";3;4',
        "2024-01-06;1;2;C;3;4" + ";" * 21_000,
        "\t\f",
    ]
    lines += [
        '2024-01-07;1;2;"' + '\\"' * 50_000 + '";3;4' + ';""' * 21_000,
        "\x00x;1;2;\x00;3;4",
    ]
    (tmp_path / "sales.csv").write_bytes("\r\n".join(lines).encode())
    sellers = {
        "2024-01-05": "A\rB",
        "2024-01-06": "C",
        "2024-01-07": '"' * 50_000,
        "\x00x": "\x00",
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        sales_df = read_csv(spark, str(tmp_path), SALES_CSV_SCHEMA)
        assert sales_df.rdd.getNumPartitions() > 1
        assert_same_rows(
            sales_df, [(day, 1, 2, seller, 3.0, 4.0) for day, seller in sellers.items()]
        )
    flagged_df = find_invalid_lines(read_numbered_lines(spark, str(tmp_path))).filter(
        "NOT rejected"
    )
    assert_same_rows(
        flagged_df.select("line_no", "problems"),
        [(3, "field_count"), (5, "field_count")],
    )


def test_names_with_special_characters_export_as_single_records(spark, tmp_path):
    names = ["\n", "\nfirst", 'quote"\nthen', "slash\\", '";"\r\n"']
    headers = {"distributor": "Nome", "distributor_id": "Código"}
    export_csv(
        make_df(DISTRIBUTORS_CSV_SCHEMA, enumerate(names)),
        str(tmp_path),
        headers,
        ["distributor_id"],
    )
    escaped = (name.replace("\\", "\\\\").replace('"', '\\"') for name in names)
    expected = [
        '"Nome";"Código"',
        *(
            f'"{name}";"{distributor_id}"'
            for distributor_id, name in enumerate(escaped)
        ),
    ]
    assert [
        row.line_text for row in read_export_records(spark, str(tmp_path)).collect()
    ] == expected


def test_restore_splits_large_archived_file_without_losing_lines(spark, tmp_path):
    lines_df = make_df(
        ARCHIVED_LINES_SCHEMA,
        [(7, line_no, f"{line_no};name") for line_no in range(1, 26)],
    )
    output_dir = restore_files(
        lines_df, str(tmp_path), DISTRIBUTORS_CSV_SCHEMA, lines_per_volume=10
    )
    assert len(data_file_mtimes(output_dir)) == 3
    assert_same_rows(
        read_csv(spark, output_dir, DISTRIBUTORS_CSV_SCHEMA),
        [(line_no, "name") for line_no in range(2, 26)],
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "a.csv": [
            f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 300)
        ],
        "b.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual = read_numbered_lines(spark, str(tmp_path)).collect()
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(
        [(path.rpartition("/")[2], *line) for path, *line in actual], expected
    )


def test_quarantine_rejected_count_matches_lines_dropped_by_ingestion(
    spark, awkward, tmp_path
):
    lines_df = Dataset(spark, awkward).sales_lines
    valid_count = valid_sales(
        read_csv(
            spark,
            restore_files(lines_df, str(tmp_path), SALES_CSV_SCHEMA),
            SALES_CSV_SCHEMA,
        )
    ).count()
    assert (
        0
        < find_invalid_lines(lines_df).filter("rejected").count()
        == data_lines(lines_df).count() - valid_count
    )


def test_multi_file_export_round_trips(spark, tmp_path, as_on_a_cluster):
    rows = list(
        enumerate([" padded\t", 'a "quote"; b', "back\\slash", "two\nlines", "Mês"] * 8)
    )
    headers = {"distributor_id": "Código", "distributor": "Nome"}
    export_csv(
        make_df(DISTRIBUTORS_CSV_SCHEMA, rows),
        str(tmp_path),
        headers,
        ["distributor_id"],
        single_file=False,
    )
    assert len(data_file_mtimes(tmp_path)) > 1
    assert_same_rows(read_export(spark, str(tmp_path), DISTRIBUTORS_CSV_SCHEMA), rows)
