"""Split external CSV files into records so that a malformed line does not corrupt other records.

In multiline mode, Spark's CSV reader reads each file in a single task, and an unclosed quote consumes the
following lines. This module instead reads the files as plain, splittable text. Only a line with an odd number
of quotes can start or end a multiline record. Those few boundary lines are paired by position, and the lines
in each span are concatenated back into one record.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    sequence,
    struct,
    when,
)

from claimflow.sources.parquet import materialize

MAX_RECORD_LINES = 10_000

# RFC 4180, but allowing quotes in unquoted fields. Possessive quantifiers avoid backtracking, so any line length works.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_OPEN_QUOTE_PATTERN = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_CLOSE_QUOTE_PATTERN = rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z'

_LINE_KEY = ["file", "line_no"]


def has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & text.rlike(_OPEN_QUOTE_PATTERN)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's ``text`` with its ``file``, input ``split`` offset and monotonically increasing ``position``."""
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("text"),
    )


def assemble_records(lines: DataFrame, max_lines: int = MAX_RECORD_LINES) -> DataFrame:
    """Assemble lines into records with ``file``, starting ``line_no`` (1-based), ``text`` and ``is_header`` columns.

    Lines may end in LF or CRLF, and empty lines between records are skipped. If a quote is not closed within
    ``max_lines``, its line and the following lines become separate records, so every line is in exactly one record.
    The lines are shuffled only if there are too many multiline records to broadcast their positions.
    """
    numbered = _add_line_numbers(materialize(lines))
    span_lines = _find_multiline_spans(numbered, max_lines).select(
        "file", explode(sequence("first", "last")).alias("line_no"), "first"
    )
    tagged = numbered.join(materialize(span_lines), _LINE_KEY, "left")
    sorted_lines = array_sort(collect_list(struct("line_no", "text")))
    multiline = (
        tagged.filter(isnotnull("first"))
        .groupBy("file", "first")
        .agg(
            array_join(sorted_lines["text"], "\n").alias("text"),
            bool_or("is_header").alias("is_header"),
        )
    )
    records = (
        tagged.filter(isnull("first"))
        .drop("first")
        .unionByName(multiline.withColumnRenamed("first", "line_no"))
    )
    text = col("text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records.filter(~_is_empty(text)).withColumn("text", stripped_text)


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Number the lines of each file. Positions are consecutive within a split, so the window runs over splits only."""
    splits = lines.groupBy("file", "split").agg(
        count("*").alias("n_lines"),
        F.max("position").alias("last"),
        F.min(when(~_is_empty(col("text")), col("position"))).alias("first_filled"),
    )
    file_window = Window.partitionBy("file")
    with_offsets = splits.withColumn(
        "shift", F.sum("n_lines").over(file_window.orderBy("split")) - col("last")
    )
    header_no = F.min(col("first_filled") + col("shift")).over(file_window)
    offsets = materialize(
        with_offsets.select("file", "split", "shift", header_no.alias("header_no"))
    )
    line_no = col("position") + col("shift")
    return lines.join(offsets, ["file", "split"]).select(
        "file",
        line_no.alias("line_no"),
        "text",
        (line_no == col("header_no")).alias("is_header"),
    )


def _find_multiline_spans(lines: DataFrame, max_lines: int) -> DataFrame:
    """Return the ``file`` and the ``first`` and ``last`` line numbers of each multiline record."""
    text = col("text")
    line_no = col("line_no")
    end_line = col("partner")
    n_quotes = octet_length(text) - octet_length(replace(text, lit('"')))
    boundaries = lines.filter(n_quotes % 2 == 1).select(
        *_LINE_KEY,
        text.rlike(_OPEN_QUOTE_PATTERN).alias("opens"),
        text.rlike(_CLOSE_QUOTE_PATTERN).alias("closes"),
    )
    # Each chunk also includes the next chunk's lines, so boundaries can be paired without a whole-file window.
    chunk_id = floor(line_no / max_lines)
    next_boundary = lead(struct("line_no", "opens", "closes"))
    paired = boundaries.withColumn(
        "stretch", explode(array(chunk_id, chunk_id - 1))
    ).withColumn(
        "partner",
        next_boundary.over(Window.partitionBy("file", "stretch").orderBy("line_no")),
    )
    is_valid_span = (
        col("opens") & end_line["closes"] & (end_line["line_no"] - line_no < max_lines)
    )
    candidates = paired.filter((col("stretch") == chunk_id) & is_valid_span).select(
        "file",
        line_no.alias("first"),
        end_line["line_no"].alias("last"),
        (col("closes") | end_line["opens"]).alias("may_touch"),
    )
    return _drop_overlapping_spans(candidates)


def _drop_overlapping_spans(candidates: DataFrame) -> DataFrame:
    """Keep alternate spans in each overlapping chain, since a line like ``",x`` can both end and start a record."""
    window = Window.partitionBy("file", when(~col("may_touch"), col("first"))).orderBy(
        "first"
    )
    overlaps_previous = lag("last").over(window).eqNullSafe(col("first"))
    numbered = candidates.withColumns(
        {"place": row_number().over(window), "touches": overlaps_previous}
    )
    index_in_chain = col("place") - F.max(when(~col("touches"), col("place"))).over(
        window
    )
    return (
        numbered.withColumn("counts", index_in_chain % 2 == 0)
        .filter("counts")
        .select("file", "first", "last")
    )
