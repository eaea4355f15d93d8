"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. Every
stage except the last filters ``docs`` without modifying its rows.
"""

from pyspark.sql import DataFrame, SparkSession

from logsilt.llm.decontamination import drop_contaminated
from logsilt.llm.exact_dedup import drop_exact_duplicates
from logsilt.llm.language_id import LanguageModel, drop_unidentified
from logsilt.llm.packing import pack, token_pieces
from logsilt.llm.plans import default_tokenizer, read_corpus_table
from logsilt.llm.simhash import drop_near_duplicates
from logsilt.llm.tables import Workspace, stored
from logsilt.session import new_scratch_path, temporary_checkpoints


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, using a model trained on the corpus."""
    return drop_unidentified(docs, LanguageModel.train(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 80% or more of the five-word shingles of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token ids and assign each a position in a 2,048-token sequence."""
    return pack(token_pieces(docs, default_tokenizer()))


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", keep_first_copies),
    ("simhash_near_dedup", keep_first_near_copies),
    ("decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            with temporary_checkpoints():
                docs = workspace.store(stage(spark, docs, sf_dir))
        output_path = new_scratch_path(spark, "sequences")
        with temporary_checkpoints():
            return stored(last_stage(spark, docs, sf_dir), output_path)
