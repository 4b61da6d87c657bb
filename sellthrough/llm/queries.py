"""Predefined reports that run each operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from sellthrough.llm.frames import read_table
from sellthrough.llm.html_extraction import extract_main_text
from sellthrough.llm.jaccard_join import jaccard_join
from sellthrough.llm.language_id import fit_tagger, detect_language
from sellthrough.llm.lattice_dedup import find_near_duplicate_vectors
from sellthrough.llm.license_scan import detect_licenses
from sellthrough.llm.mixing import MixConfig, plan_mix
from sellthrough.llm.packing import pack_pieces
from sellthrough.llm.permutation_index import PermutationIndex
from sellthrough.llm.secret_scan import BASE_KINDS, find_secrets
from sellthrough.llm.tokenizing import tokenize_into_pieces

TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
CONTEXT_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 0


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `TRAINING_MIX` takes from each document, with its source's size and target."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count, matching on four-word shingle Jaccard similarity >= 0.85."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def run_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and match count, matching on equal label and cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, scope="label"
    )


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, from a model trained without the 25% holdout set."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    language = detect_language("text", fit_tagger(docs.filter(~col("held_out"))))
    return docs.select("doc_id", "held_out", language.alias("language")).select(
        "doc_id",
        "held_out",
        col("language.lang").alias("lang_pred"),
        "language.score",
        size("language.spans").cast("long").alias("n_spans"),
    )


def run_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base-rule matches (counts by kind and a digest), all spans and the likely live count.

    Each document is treated as a repository, and its source as the owner.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(_format_spans(filter_by_kind(*BASE_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
        size(F.filter("secrets", lambda secret: secret.live))
        .cast("long")
        .alias("n_live"),
    )


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def run_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_manifest` on all documents."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of up to `CONTEXT_TOKENS` tokens.

    `TOKENIZER_FILE` is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs, tokenizer_path, CONTEXT_TOKENS, EOS_TOKEN_ID, by_word=True
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each piece from `build_training_pieces`, replacing ids with their CRC-32."""
    pieces = build_training_pieces(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def run_license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, their spans, the highest coverage and whether any license restricts use."""
    matches = read_table(spark, data_dir, "documents").select(
        "doc_id", detect_licenses("text").alias("found")
    )
    return matches.select(
        "doc_id",
        size("found").cast("long").alias("n_matches"),
        array_join(array_sort(array_distinct("found.license")), ",").alias("licenses"),
        _format_spans(col("found"), "license").alias("spans"),
        coalesce(array_max("found.coverage"), lit(0.0)).alias("coverage"),
        array_contains("found.family", "restricted").alias("restricted"),
    )


def run_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated list of ``label:start:end``."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
        ),
        ",",
    )
