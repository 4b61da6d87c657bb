"""Test that a hot key with half of the rows is distributed across partitions when broadcast joins are disabled.

The hot key is a text, vector, host or conversation. All texts, credentials and chat turns are synthetic.
"""

import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    format_string,
    lit,
    md5,
    nullif,
    spark_partition_id,
    xxhash64,
)

from sellthrough.llm import frames, preferences
from sellthrough.llm.html_extraction import extract_main_text
from sellthrough.llm.jaccard_join import jaccard_join
from sellthrough.llm.lattice_dedup import find_near_duplicate_vectors
from sellthrough.llm.mixing import mix_sources
from sellthrough.llm.queries import TRAINING_MIX
from sellthrough.llm.secret_scan import find_secrets, redact_secrets
from sellthrough.workspace import materialize
from tests.support import assert_same_rows, settings

NUM_ROWS = 6000


@pytest.fixture(autouse=True)
def scaled_down(spark, monkeypatch, as_on_a_cluster):
    """Lower skew thresholds for the small dataset. With only eight partitions, the skew factor must also be low."""
    monkeypatch.setattr(frames, "COPIES_PER_PART", 50)
    aqe_conf = {
        "advisoryPartitionSizeInBytes": "1k",
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "skewJoin.skewedPartitionFactor": "1.5",
    }
    with settings(
        spark, {f"spark.sql.adaptive.{name}": value for name, value in aqe_conf.items()}
    ):
        yield


def group() -> Column:
    """Return a skewed key that is 0 for half of the rows and unique for the rest."""
    return col("id") * (col("id") % 2)


def table(**columns: Column) -> DataFrame:
    range_df = SparkSession.active().range(NUM_ROWS, numPartitions=8)
    return materialize(
        range_df.select(*(value.alias(name) for name, value in columns.items()))
    )


def max_partition_fraction(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


@pytest.fixture(scope="module")
def docs() -> DataFrame:
    group_key = group().cast("string")
    return table(
        doc_id=col("id"), text=concat(lit("token="), md5(group_key)), source=group_key
    )


@pytest.mark.parametrize("operator", [jaccard_join, find_secrets, redact_secrets])
def test_duplicate_texts_do_not_skew_partitions(docs, operator):
    assert max_partition_fraction(operator(docs)) < 0.25


@pytest.mark.parametrize("salted_digests", [1, 100])
def test_salted_join_avoids_skew_without_aqe_and_matches_left_join(
    spark, monkeypatch, salted_digests
):
    monkeypatch.setattr(frames, "SALTED_DIGESTS", salted_digests)
    df = table(id=col("id"), digest=nullif(group() % 80, lit(1)))
    counts_df = (
        df.where("digest < 70")
        .groupBy("digest")
        .agg(count("*").alias("copies"), F.max("id").alias("last"))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = frames.join_by_digest(df, materialize(counts_df), "id")
        assert max_partition_fraction(joined_df) < 0.25
        assert_same_rows(joined_df, df.join(counts_df.drop("copies"), "digest", "left"))


def test_dominant_source_does_not_skew_partitions(docs):
    assert max_partition_fraction(mix_sources(docs, TRAINING_MIX)) < 0.25


def test_duplicate_vectors_do_not_skew_partitions():
    vector = array(*(xxhash64(group(), lit(dim)).cast("float") for dim in range(32)))
    assert (
        max_partition_fraction(
            find_near_duplicate_vectors(table(vec_id=col("id"), embedding=vector))
        )
        < 0.25
    )


def test_dominant_host_does_not_skew_partitions():
    url = format_string("https://site%d.example/", group())
    html = format_string("<p>Page %d</p>", "id")
    assert max_partition_fraction(extract_main_text(table(url=url, html=html))) < 0.25


def test_large_conversation_is_distributed_before_ranking_turns(monkeypatch):
    partition_fractions = []
    with_rank = preferences.with_rank

    def with_rank_spy(df: DataFrame, *ordering: list[str]) -> DataFrame:
        partition_fractions.append(max_partition_fraction(df))
        return with_rank(df, *ordering)

    monkeypatch.setattr(preferences, "with_rank", with_rank_spy)
    turns = table(
        conv_id=group(),
        side=lit("chosen"),
        turn=col("id"),
        role=lit("user"),
        text=lit("Hi"),
    )
    assert (
        preferences.format_preferences(turns, part_turns=100)
        .where("conv_id = 0")
        .count()
        == NUM_ROWS / 2 / 100
    )
    assert max(partition_fractions) < 0.25
