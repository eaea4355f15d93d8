"""Corpus operators configured with production settings, each a function of ``(spark, data_dir)``.

The data directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text)
and ``labels`` (doc_id, quality, toxic).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    avg,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lpad,
    sha2,
    size,
)

from logsilt.functions.basics import lower_hex
from logsilt.llm.decontamination import find_contamination
from logsilt.llm.exact_dedup import exact_duplicate_groups
from logsilt.llm.importance import resample, target_sample
from logsilt.llm.language_id import LanguageModel, identify_languages
from logsilt.llm.license_templates import PHRASES
from logsilt.llm.licenses import find_licenses
from logsilt.llm.ngram_model import NgramModel
from logsilt.llm.packing import pack, token_pieces
from logsilt.llm.repeats import remove_repeated_substrings
from logsilt.llm.simhash import near_duplicate_clusters

# DuckDB SQL equivalent of ``exact_copies``.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept,
    text_sha256
FROM digests
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 200-byte substrings that occur more than once."""
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, LanguageModel.train(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir))


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model, holding out a seventh from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = NgramModel.train(docs.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents selected by importance resampling towards those labelled high-quality and not toxic.

    The sampling fraction is the proportion of high-quality labels, or 1.0 if there are no labels.
    """
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_high_quality = col("quality") == 1
    fraction = labels.agg(coalesce(avg(is_high_quality.cast("int")), lit(1.0))).first()[
        0
    ]
    return resample(
        docs,
        target_sample(
            docs, labels.where(is_high_quality & ~col("toxic").eqNullSafe(1))
        ),
        fraction,
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster, linked at Hamming distance <= 3."""
    clusters = near_duplicate_clusters(read_corpus_table(spark, data_dir))
    return clusters.withColumn("fingerprint", lpad(lower_hex("fingerprint"), 16, "0"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The base metrics cover only the short exact-match phrases."""

    def format_labels(spans_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{spans_col}.label")), ",")

    phrase_spans = F.filter(
        "spans", lambda span: span["template"].isin([phrase.name for phrase in PHRASES])
    )
    findings = find_licenses(read_corpus_table(spark, data_dir)).withColumn(
        "base", phrase_spans
    )
    return findings.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, returning each piece's position and token id checksum."""
    pieces = token_pieces(read_corpus_table(spark, data_dir), default_tokenizer())
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
