"""Read and write ``;``-delimited CSV files: distributor uploads and spreadsheet exports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sellthrough.functions.columns import with_pushdown_barrier
from sellthrough.functions.fields import (
    QUOTED_FIELD_PATTERN,
    parse_field,
    split_line,
    unquote,
)

DIALECT = {"sep": ";", "quote": '"', "escape": "\\"}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file, or a directory recursively, skipping each file's header and blank lines.

    Lines end with LF or CRLF. Fields map to ``schema`` by position. An empty, missing or unparseable field
    becomes null without affecting the rest of the row, and any extra fields are ignored.
    """
    return _scan(spark.read, path, schema)


def stream_csv(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream CSV files as they arrive in ``folder``, using the same parsing rules as `read_csv`."""
    return _scan(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder, schema
    )


def strip_line_ending(line: Column) -> Column:
    """Remove the trailing CR, if any, from a line that was split on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def parse_csv_fields(lines: DataFrame, schema: str) -> DataFrame:
    """Split ``line_text`` into a string column per ``schema`` field; ``wrong_width`` flags a field count mismatch."""
    field_names = StructType.fromDDL(schema).names
    tokenized = lines.withColumn(
        "_fields", with_pushdown_barrier(split_line(col("line_text"), len(field_names)))
    )
    fields = (
        unquote(get("_fields", index)).alias(name)
        for index, name in enumerate(field_names)
    )
    return tokenized.select(
        *lines.columns,
        *fields,
        (size("_fields") != len(field_names)).alias("wrong_width"),
    )


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast the string columns in ``schema`` to their declared types, placing all other columns first.

    The values are emitted by a generator expression so that downstream filters do not parse the text again.
    """
    target_schema = StructType.fromDDL(schema)
    values = struct(
        *(
            parse_field(col(field.name), field.dataType).alias(field.name)
            for field in target_schema
        )
    )
    return df.select(
        *(name for name in df.columns if name not in target_schema.names),
        inline(array(values)),
    )


def export_csv(
    report: DataFrame,
    folder: str,
    headers: Mapping[str, str],
    order: Sequence[str],
    single_file: bool = True,
) -> None:
    """Overwrite ``folder`` with a CSV of the columns in ``headers``, using their display names and quoting all fields.

    A single file is written by one task, so use it only for summaries. The report is still computed in
    parallel; only the result rows are shuffled to that task.
    """
    sorted_report = (
        report.repartition(1).sortWithinPartitions(*order)
        if single_file
        else report.orderBy(*order)
    )
    sorted_report.select(
        *(col(name).alias(header) for name, header in headers.items())
    ).write.csv(
        folder,
        mode="overwrite",
        header=True,
        quoteAll=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **DIALECT,
    )


def read_export(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read `export_csv` output. Without ``schema``, columns are strings named by the header row."""
    return spark.read.csv(folder, schema, header=True, multiLine=True, **DIALECT)


def read_export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read `export_csv` output as raw ``line_text`` records, including the header.

    Only a line break after a closing quote ends a record. Identifying closing quotes requires reading each
    file whole, so use this only for summaries.
    """
    records = regexp_extract_all("value", lit(f"(?s)(?:{QUOTED_FIELD_PATTERN};?)++"), 0)
    return spark.read.text(folder, wholetext=True).select(
        explode(records).alias("line_text")
    )


def _scan(
    reader: DataFrameReader | DataStreamReader, path: str, schema: str
) -> DataFrame:
    """Read whole lines and parse them into ``schema``.

    Spark's CSV reader only splits lines and skips headers: its delimiter and quote never occur within a line.
    """
    whole_line_options = {"sep": "\n", "lineSep": "\n", "quote": "\uffff"}
    lines = reader.csv(
        path, "line string", header=True, recursiveFileLookup=True, **whole_line_options
    )
    parsed = parse_csv_fields(
        lines.select(strip_line_ending(col("line")).alias("line_text")), schema
    )
    return cast_to_schema(parsed.drop("line_text", "wrong_width"), schema)
