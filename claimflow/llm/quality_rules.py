"""Rules that reject short, repetitive and boilerplate documents.

Boilerplate is detected by document frequency: a line shared by many distinct documents from one host is
treated as a menu, notice or signature rather than content. Counting shuffles only hashes. The frequent
lines are then distributed to the tasks, which remove them while scanning the texts.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    min_by,
    xxhash64,
)

from claimflow.llm.batches import make_row_kernel, utf8, with_fields
from claimflow.llm.lines import Lines
from claimflow.llm.resemblance import are_near_duplicates, sketches
from claimflow.llm.shared_lookup import build_shared_lookup
from claimflow.llm.words import count_words_in_repeated_windows
from claimflow.operators.joins import sample_for_skew, unique_column_name, spread_join
from claimflow.sources.parquet import materialize

SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document filtering and boilerplate removal.

    A line is removed if it appears in more than ``max_line_documents`` documents from its host, regardless of
    host size. If ``max_line_share`` is set, lines in at most that fraction of a host's texts are also kept.

    Texts are near-duplicates, and count as one document, if they share at least ``min_copy_resemblance`` of
    their word bigrams and their remaining lines are edits of each other. Pages that share a template but have
    distinct content are not near-duplicates.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 3
    max_line_share: float = 0.0
    min_remaining_share: float = 0.5
    min_copy_resemblance: float = 0.65


def with_text_statistics(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add five count columns, all 0 for null or empty text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in
    :data:`SYMBOLS`), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by trigrams that occur at least twice).
    """
    return with_fields(
        docs_df,
        [utf8(text_col)],
        _STATISTICS_SCHEMA,
        make_row_kernel(_compute_text_statistics),
    )


def apply_quality_rules(
    docs_df: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the counts from :func:`with_text_statistics`, the text with boilerplate removed, and quality flags.

    ``clean_text`` omits frequent lines; ``n_removed_lines`` and ``n_removed_words`` count what was removed.
    ``base_failed`` flags texts with too few words or too many repeated words. ``depleted`` flags texts left with
    no words or less than ``min_remaining_share`` of them. ``kept`` is true when neither flag is set.

    Lines are compared after lowercasing A-Z, normalising digits and collapsing whitespace; blank lines are
    always kept. Exact and near-duplicate texts count as one document, so a duplicated article is not mistaken
    for boilerplate. Null hosts are grouped together. Null texts stay null and are rejected. Ids are ignored,
    and values exactly at a threshold pass.

    All rows are processed, including duplicates and rows with null ids; empty input yields empty output.
    Texts are never truncated. Other columns are preserved unless an output column has the same name.
    """
    input_cols = [utf8(text_col), xxhash64(host_col)]
    frequent_line_lookup = build_shared_lookup(
        _find_frequent_lines(docs_df, *input_cols, limits)
    )

    def make_kernel():
        find_keys = frequent_line_lookup.finder()

        def clean_batch(texts: pa.Array, hosts: pa.Array) -> list:
            lines = Lines.of(texts, hosts)
            is_boilerplate, _ = find_keys(lines.keys)
            n_removed_lines = lines.totals(is_boilerplate)
            n_removed_words = lines.totals(lines.n_words * is_boilerplate)
            clean_texts = pc.binary_join(
                lines.by_text(lines.spellings, ~is_boilerplate), b"\n"
            ).view(pa.string())
            return [
                *zip(*map(_compute_text_statistics, texts.to_pylist())),
                pc.if_else(n_removed_lines > 0, clean_texts, None),
                n_removed_lines,
                n_removed_words,
            ]

        return clean_batch

    temp_text_col = unique_column_name("_shortened", docs_df)
    output_schema = f"{_STATISTICS_SCHEMA}, {temp_text_col} string, n_removed_lines long, n_removed_words long"
    n_remaining_words = col("n_words") - col("n_removed_words")
    base_failed = (col("n_words") < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * col("n_words")
    )
    depleted = (n_remaining_words == 0) | (
        n_remaining_words < limits.min_remaining_share * col("n_words")
    )
    result_cols = {
        "clean_text": coalesce(temp_text_col, text_col),
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return (
        with_fields(docs_df, input_cols, output_schema, make_kernel)
        .withColumns(result_cols)
        .drop(temp_text_col)
    )


def _find_frequent_lines(
    docs_df: DataFrame, text: Column, host: Column, limits: QualityThresholds
) -> DataFrame:
    """Return the ``key`` of every line that exceeds the frequency thresholds.

    Counts are partially aggregated before the shuffle, so large hosts and common lines do not cause skew.
    """

    def compute_keys_and_sketches(texts: pa.Array, hosts: pa.Array) -> list[pa.Array]:
        lines = Lines.of(texts, hosts)
        return [lines.by_text(lines.keys, lines.n_words > 0), sketches(lines)]

    texts_df = docs_df.select(
        text.alias("raw"), host.alias("host"), xxhash64(host, text).alias("text")
    )
    output_schema = "keys array<long>, sketch array<long>"
    sketches_df = with_fields(
        texts_df,
        [col("raw"), col("host")],
        output_schema,
        lambda: compute_keys_and_sketches,
    )
    deduplicated_df = materialize(sketches_df.drop("raw").dropDuplicates(["text"]))

    lines_df = deduplicated_df.select(
        "host", "text", explode(array_distinct("keys")).alias("key")
    )
    # Group lines found in exactly the same texts (e.g. a template's lines) into a passage that is evaluated once.
    line_counts_df = lines_df.groupBy("host", "key").agg(
        count("*").alias("texts"), bit_xor("text").alias("passage")
    )
    candidate_lines_df = materialize(
        line_counts_df.filter(col("texts") > limits.max_line_documents)
    )
    if limits.max_line_share:
        host_sizes_df = materialize(
            deduplicated_df.groupBy("host").agg(count("*").alias("host_texts"))
        )
        with_host_sizes_df = spread_join(
            candidate_lines_df, host_sizes_df, ["host"], spread_by="key"
        )
        candidate_lines_df = materialize(
            with_host_sizes_df.filter(
                col("texts") > limits.max_line_share * col("host_texts")
            )
        )

    passage_keys_df = materialize(
        candidate_lines_df.groupBy("passage").agg(F.min("key").alias("key"))
    )
    passage_texts_df = spread_join(
        lines_df, passage_keys_df, ["key"], spread_by="text"
    ).select("passage", "text")
    frequent_passages_df = _filter_by_document_frequency(
        materialize(
            passage_texts_df.join(deduplicated_df.select("text", "sketch"), "text")
        ),
        limits,
    )
    return candidate_lines_df.join(frequent_passages_df, "passage", "left_semi").select(
        "key"
    )


def _filter_by_document_frequency(
    passage_texts_df: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return passages found in more than ``max_line_documents`` texts, no two of which are near-duplicates.

    Each iteration greedily selects one representative per passage: the lowest-hash text that is not a
    near-duplicate of an earlier one. A passage is dropped when no candidates remain. Every text is checked,
    but without an all-pairs comparison.
    """
    representative_cols = [f"picked_{n}" for n in range(limits.max_line_documents)]
    sample_df = sample_for_skew(passage_texts_df.select("passage"))
    candidates_df = passage_texts_df
    for iteration, col_name in enumerate(representative_cols, 1):
        previous_aggs = [
            first(sketch_col).alias(sketch_col)
            for sketch_col in representative_cols[: iteration - 1]
        ]
        representatives_df = materialize(
            candidates_df.groupBy("passage").agg(
                min_by("sketch", "text").alias(col_name), *previous_aggs
            )
        )
        candidates_df = spread_join(
            passage_texts_df,
            representatives_df,
            ["passage"],
            spread_by="text",
            sample=sample_df,
        )
        for sketch_col in representative_cols[:iteration]:
            candidates_df = candidates_df.filter(
                ~are_near_duplicates("sketch", sketch_col, limits.min_copy_resemblance)
            )
    return candidates_df.select("passage").distinct()


def _compute_text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).translate(None, _CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        count_words_in_repeated_windows(words),
    )
