"""Queries that run each operator with its production settings on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
    when,
)

from claimflow.llm.alignment import align_tokenizers
from claimflow.llm.apportionment import with_global_rank
from claimflow.llm.bpe import Vocabulary, encode_texts
from claimflow.llm.html_extraction import extract_main_text
from claimflow.llm.kneser_ney import score_texts, train_language_model
from claimflow.llm.labels import in_fold
from claimflow.llm.language_id import fit_language_profiles, identify_languages
from claimflow.llm.mixing import mix_sources
from claimflow.llm.periodic_runs import find_periodic_runs, most_repeated_run
from claimflow.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from claimflow.llm.quality_rules import apply_quality_rules
from claimflow.llm.simhash import find_near_duplicate_groups
from claimflow.llm.token_groups import TokenizerPair
from claimflow.llm.top_k import quantize, top_inner_products
from claimflow.llm.toxicity import fit_toxicity_model, score_toxicity
from claimflow.llm.warc_captures import (
    assemble_captures,
    metadata_field,
    with_originals,
)
from claimflow.llm.warc_files import PAGE_ID_FIELD, read_records, write_archives
from claimflow.llm.words import word_count
from claimflow.sources.folders import create_scratch_folder
from claimflow.sources.parquet import materialize

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
# Holdout splits as (number of folds, fold index). Each model's training excludes that fold's labels or text.
LANGUAGE_MODEL_HOLDOUT = (10, 0)
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)
LANGUAGE_ID_HOLDOUT = (5, 0)

# Brute-force DuckDB reference query for nearest_by_inner_product.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND v.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# DuckDB reference query for warc_round_trip, computed without writing archives.
PAYLOAD_DIGESTS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1:5 * i + 5])::INT + 1]), '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR`` on the driver."""
    return Vocabulary.read(
        spark, _resolve_tokenizer_path(tokenizer_dir, VOCABULARY_FILE)
    )


def read_tokenizer_pair(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TokenizerPair:
    """Load the byte-level and SentencePiece tokenizers from the same directory as :func:`read_vocabulary`."""
    return TokenizerPair.read(
        spark,
        *[
            _resolve_tokenizer_path(tokenizer_dir, name)
            for name in ALIGNED_TOKENIZER_FILES
        ],
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` from the cycle 1, 2, 3, in code point order with nulls last."""
    sources = with_global_rank(
        docs.select(col("source").cast("string")).distinct(), asc_nulls_last("source")
    )
    cycle_index = (col("rank") % len(SOURCE_WEIGHT_CYCLE)).cast("int")
    return sources.select(
        "source", lit(list(SOURCE_WEIGHT_CYCLE))[cycle_index].alias("weight")
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the held-out third."""
    is_train = ~in_fold("doc_id", *QUALITY_HOLDOUT)
    return fit_quality_model(
        docs.filter(is_train),
        read_corpus_table(spark, data_dir, "labels").filter(is_train),
    )


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding, quantized in steps of 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "container",
        "consensus",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in ``out_dir``, read them back and report what was stored for each page.

    A page that duplicates an earlier page's payload is a revisit record, with the original's id in ``refers_to``.
    """
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        out_dir or create_scratch_folder(spark),
    )
    records = materialize(read_records(archives, keep_payloads=False))
    captures = with_originals(materialize(assemble_captures(records)))
    payload_record = coalesce("original.response", "response")
    return captures.select(
        metadata_field(col("metadata"), PAGE_ID_FIELD).cast("long").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        metadata_field(col("original.metadata"), PAGE_ID_FIELD)
        .cast("long")
        .alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, capped at three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(doc_sizes, assign_cyclic_weights(doc_sizes))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule counts and pass/fail result, treating its source as the host."""
    rule_results = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rule_results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def kneser_ney_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained without the held-out tenth."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", in_fold("doc_id", *LANGUAGE_MODEL_HOLDOUT))
    model = train_language_model(docs.filter(~col("held_out")), order=3)
    scored = score_texts(docs, model).withColumn(
        "train_tokens", lit(model.train_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(
        docs, read_vocabulary(spark, tokenizer_dir), packed=True, round_trip=True
    )
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded.select("doc_id", "n_tokens", *digests)


def kernel_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality; ``held_out`` flags labels excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        in_fold("doc_id", *QUALITY_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
    )


def restored_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic; ``held_out`` flags labels excluded from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", *TOXICITY_HOLDOUT)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def hyperdimensional_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; ``held_out`` flags documents not used to fit the language profiles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *LANGUAGE_ID_HOLDOUT)
    predicted = identify_languages(docs, fit_language_profiles(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's two tokenizations and include the SHA-256 of its groups, or '' if it has none."""
    aligned = align_tokenizers(
        read_corpus_table(spark, data_dir, "documents"),
        read_tokenizer_pair(spark, tokenizer_dir),
        keep_of_groups=lambda groups: when(groups == "", "").otherwise(
            sha2(groups, 256)
        ),
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and SHA-256 digests of its runs and collapsed text."""
    doc_runs = find_periodic_runs(docs.select("doc_id", "text")).withColumn(
        "strongest", most_repeated_run(col("runs"))
    )
    lines = transform(
        "runs",
        lambda run: concat(
            concat_ws(",", run.start, run.length, run.period), lit("\n")
        ),
    )
    return doc_runs.select(
        "doc_id",
        array_size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    folder = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{folder}/{name}"
