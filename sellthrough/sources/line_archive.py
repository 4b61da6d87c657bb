"""CSV files archived as a table of lines with the columns ``file_id``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    monotonically_increasing_id,
    row_number,
    trim,
    when,
)
from pyspark.sql.types import StructType

from sellthrough.operators.ordering import with_rank
from sellthrough.sources.csv_files import DIALECT, parse_csv_fields, strip_line_ending

LINES_PER_CHUNK = 250_000


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a file, or recursively from a directory, using each file's path as its ``file_id``."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("serial"),
        strip_line_ending(col("value")).alias("line_text"),
    )
    numbered_lines = with_rank(lines, ["file_id"], ["block_start", "serial"])
    return numbered_lines.select("file_id", col("rank").alias("line_no"), "line_text")


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and the first line (header) of each file."""
    return lines.filter((col("line_no") != 1) & (trim("line_text") != ""))


def split_fields(lines: DataFrame, schema: str) -> DataFrame:
    """Parse `data_lines` into one string column per field of ``schema``, plus a ``wrong_width`` flag."""
    return parse_csv_fields(data_lines(lines), schema)


def restore_files(
    lines: DataFrame,
    output_dir: str,
    schema: str,
    lines_per_volume: int = LINES_PER_CHUNK,
) -> str:
    """Restore the archived files under ``output_dir`` and return that path.

    Large files are split into chunks that separate tasks write. Readers skip the first non-blank line of
    every file, so a chunk that does not start with the original header gets one generated from ``schema``.
    """
    header = DIALECT["sep"].join(StructType.fromDDL(schema).names) + "\n"
    is_data = col("line_no") != 1
    is_chunk_start = (
        row_number().over(Window.partitionBy("file_id", "volume").orderBy("line_no"))
        == 1
    )
    text = concat(when(is_chunk_start & is_data, header).otherwise(""), "line_text")
    (
        lines.filter(is_data | col("line_text").rlike(r"\p{Graph}"))
        .withColumn("volume", floor((col("line_no") - 1) / lines_per_volume))
        .withColumn("text", text)
        .sortWithinPartitions("file_id", "volume", "line_no")
        .select("file_id", "volume", "text")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("file_id", "volume")
        .text(output_dir)
    )
    return output_dir
