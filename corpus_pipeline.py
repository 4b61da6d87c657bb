"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All stages except the last preserve the ``documents``
schema; the last returns one row per document chunk with its token ids and position. To write one row per sequence,
run ``spark-submit corpus_pipeline.py --data FOLDER --output FOLDER``.

Every stage processes texts of any length without truncation, returns an empty result for empty input, and accepts
nulls in any column. Extra columns, regardless of name, pass through all stages except the last.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from sellthrough.llm.frames import read_table
from sellthrough.llm.jaccard_join import drop_near_duplicates
from sellthrough.llm.language_id import fit_tagger, filter_by_language_score
from sellthrough.llm.mixing import mix_sources
from sellthrough.llm.packing import assemble_sequences, pack_pieces
from sellthrough.llm.queries import CONTEXT_TOKENS, TRAINING_MIX, build_training_pieces
from sellthrough.llm.secret_scan import redact_secrets
from sellthrough.session import start_session
from sellthrough.workspace import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language and label the rest with the predicted language.

    Texts that are null, empty or contain no letters are dropped. The model is trained on rows with a non-null
    ``lang``, so the result is empty if there are none. Ties are broken by language in code point order. Duplicate
    rows are preserved.
    """
    return filter_by_language_score(docs, fit_tagger(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Each cluster keeps a single copy of the document with the lowest id (nulls last). Texts with no words never
    match and are all kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker, without dropping any documents.

    The scan treats each document as a repository and its source (including null) as the owner. Texts without
    credentials, including null and empty texts, are unchanged. Duplicate rows are preserved and ``n_chars`` is
    recomputed.
    """
    return _recompute_char_counts(redact_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample sources to match the training mix. Documents keep their ids across epochs.

    A null source is treated like any other source. Texts with no words are dropped, and duplicate rows get the
    same sampling decision. ``n_chars`` is recomputed.
    """
    return _recompute_char_counts(mix_sources(docs, TRAINING_MIX, epoch=None))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its ``ids`` and their CRC-32, to a sequence.

    A null or empty text produces only the end token. Each duplicate row produces its own chunks.
    """
    return _tokenize_and_pack(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    return _apply_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Clean, mix and pack a corpus, and write its sequences of token ids as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--tokenizers", help="the folder of tokenizer files (default: TOKENIZER_DIR)"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session("corpus pipeline")
    packed = _tokenize_and_pack(
        _apply_stages(STAGES[:-1], spark, args.data), args.tokenizers
    )
    assemble_sequences(packed).write.parquet(args.output)


def _apply_stages(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    return pack_pieces(
        build_training_pieces(docs, tokenizer_dir), CONTEXT_TOKENS
    ).withColumn("ids_crc32", crc32("ids"))


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
