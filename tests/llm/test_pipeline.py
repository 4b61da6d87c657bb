"""Test that each pipeline stage's results propagate downstream. All documents and credentials are synthetic."""

import random
import zlib

from pyspark.sql.functions import col, concat, lit, when

import corpus_pipeline
from sellthrough.llm.queries import build_training_pieces
from sellthrough.workspace import materialize
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_rows = [
        (n, random_text(rng, 200, lang), f"source {n % 4}", lang)
        for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    dirty_rows = [
        (100, clean_rows[0][1]),
        (101, apply_random_edits(rng, clean_rows[1][1], 2)),
        (102, "12 34"),
        (103, None),
        clean_rows[2],
    ]
    edge_case_rows = [
        (104, f"{random_text(rng, 50)} password=0123456789abcdef", None),
        (None, random_text(rng, 20_000)),
    ]
    docs = with_clashing_columns(documents(clean_rows + dirty_rows + edge_case_rows))
    results = {}
    invalid_utf8 = concat("text", lit(b" \xff\xc3").cast("string"))
    docs = docs.withColumn(
        "text", when(col("doc_id").isNull(), invalid_utf8).otherwise(col("text"))
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results[name] = docs.collect()

    ids = {name: {row.doc_id for row in rows} for name, rows in results.items()}
    assert ids["language_id"] == {*range(45), 100, 101, 104, None}
    assert ids["near_duplicates"] == ids["secret_scan"] == {*range(45), 104, None}
    texts = {row.doc_id: row.text for row in results["secret_scan"]}
    assert len(results["secret_scan"]) == 47 and texts[104].endswith(" [SECRET]")
    assert all(texts[doc_id] == text for doc_id, text, *_ in clean_rows)
    word_counts = {
        name: sum(len(row.text.split()) for row in results[name])
        for name in ("secret_scan", "source_mix")
    }
    assert 0 <= 1.5 * word_counts["secret_scan"] - word_counts["source_mix"] < 6
    assert all(row.n_chars == len(row.text) for row in results["source_mix"])
    assert sum(row.piece == 0 for row in results["packing"]) == len(
        results["source_mix"]
    )


def test_packing_stage_returns_all_tokens_at_correct_offsets(spark):
    rng = random.Random(2)
    docs = documents(
        [
            (n, random_text(rng, word_count))
            for n, word_count in enumerate([3, 40, 40, 300, 3000])
        ]
    )
    packed = corpus_pipeline.pack(spark, docs, "unused").collect()
    sequences = {}
    for row in sorted(packed, key=lambda row: row.offset):
        sequence = sequences.setdefault(row.sequence_id, bytearray())
        assert (len(sequence), len(row.ids), zlib.crc32(row.ids)) == (
            4 * row.offset,
            4 * row.length,
            row.ids_crc32,
        )
        sequence += row.ids
    expected = build_training_pieces(docs).select("doc_id", "piece", "ids").collect()
    assert sorted((row.doc_id, row.piece, row.ids) for row in packed) == sorted(
        map(tuple, expected)
    )


def test_cli_writes_token_id_sequences(spark, small, tmp_path):
    corpus_pipeline.main([f"--data={small}", f"--output={tmp_path / 'sequences'}"])
    lengths = [
        len(row.ids) // 4
        for row in spark.read.parquet(str(tmp_path / "sequences")).collect()
    ]
    assert max(lengths) == 2048 and len(lengths) <= sum(lengths) // 2048 + 2


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
