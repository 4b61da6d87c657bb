"""Column expressions for validating and normalizing people's names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lower, regexp_replace, trim

from sellthrough.functions.columns import ColumnLike, as_column


def has_name(name: ColumnLike) -> Column:
    """Return whether the name is non-null and non-empty. The result is never null."""
    return as_column(name).isNotNull() & (as_column(name) != "")


def normalize_name(name: ColumnLike) -> Column:
    """Strip accents, convert to lowercase, and trim and collapse whitespace.

    Spark has no Unicode decomposition, so that step runs in an Arrow UDF. Apply this to distinct names rather
    than to every sales row.
    """

    @arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    unaccented = regexp_replace(decompose(name), r"\p{Mn}", "")
    return trim(regexp_replace(lower(unaccented), r"[ \t\u00a0]+", " "))
