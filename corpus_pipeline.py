"""Pipeline that converts raw documents to token ids: filter, clean, deduplicate, mix and tokenize.

Each stage takes a session, the previous stage's output, and the data folder. All but the last return
only the columns of ``documents``. Null, empty, duplicate and very long rows are handled as described
in the operators' docstrings, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from claimflow.llm.batches import utf8
from claimflow.llm.bpe import encode_texts
from claimflow.llm.mixing import MixConfig, plan_mix, repeat_documents
from claimflow.llm.quality_classifier import score_quality
from claimflow.llm.quality_rules import apply_quality_rules
from claimflow.llm.queries import (
    assign_cyclic_weights,
    read_corpus_table,
    read_vocabulary,
    train_quality_model,
)
from claimflow.llm.simhash import drop_near_duplicates
from claimflow.llm.words import WORD_PATTERN, word_count
from claimflow.sources.parquet import run_materialized_stages

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the folder's labels. Without labels, keep them all."""
    scored = score_quality(
        docs.select(DOCUMENT_COLUMNS), train_quality_model(spark, docs, sf_dir)
    )
    return scored.filter(col("predicted") == 1).select(DOCUMENT_COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source, and drop null, short, repetitive and boilerplate-heavy texts."""
    filtered = apply_quality_rules(docs.select(DOCUMENT_COLUMNS)).filter("kept")
    n_chars = when(col("n_removed_lines") > 0, length("clean_text")).otherwise(
        col("n_chars")
    )
    return filtered.withColumns({"text": col("clean_text"), "n_chars": n_chars}).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one copy of the document with the smallest id in each group."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match source weights 1, 2, 3, 1, ... Drop texts with no words."""
    plan = plan_mix(
        docs,
        assign_cyclic_weights(docs),
        word_count("text"),
        MixConfig(key_cols=["doc_id", "text"]),
    )
    docs_with_words = docs.select(DOCUMENT_COLUMNS).filter(
        col("text").rlike(WORD_PATTERN)
    )
    return repeat_documents(plan.apply(docs_with_words)).select(DOCUMENT_COLUMNS)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row; ``lossless`` flags whether the ids decode back to its text. Null texts have no tokens."""
    encoded = encode_texts(
        docs.select("doc_id", "source", "text"), read_vocabulary(spark), round_trip=True
    )
    return encoded.select(
        "doc_id",
        "source",
        "n_tokens",
        "token_ids",
        (col("decoded") == utf8("text")).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is written to the shared folder and read back."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_materialized_stages(read_corpus_table(spark, sf_dir, "documents"), steps)
