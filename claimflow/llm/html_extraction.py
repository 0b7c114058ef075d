"""Extract the main text of web pages using per-host consensus on the content container.

Pages on the same host share a template. Each page votes for the path of its best container, and a second
pass extracts text from the consensus paths. This finds a short article even when a notice or the comments
on its page score higher.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)

from claimflow.llm.batches import make_row_kernel, utf8, with_fields
from claimflow.llm.page_outline import Outline
from claimflow.operators.joins import sample_for_skew, unique_column_name, spread_join
from claimflow.sources.parquet import materialize


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has no host."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def find_consensus_paths(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_votes: int = 2,
    min_share: float = 0.2,
) -> DataFrame:
    """Return each ``host`` with its consensus ``paths``, sorted by descending vote count, then alphabetically.

    A path needs at least ``min_share`` of its host's votes, which bounds the list size. Pages without a host or
    without text do not vote, and duplicate pages each count. Votes are pre-aggregated before the shuffle.
    """

    def find_best_path(html: bytes) -> tuple[str | None]:
        outline = Outline.of(html.decode(errors="replace"))
        best = outline.best_container()
        return (None if best is None else outline.path_of(best),)

    pages_with_host = pages.select(
        extract_host(col(url_col)).alias("host"), col(html_col).alias("html")
    ).dropna(subset="host")
    page_paths = with_fields(
        pages_with_host, [utf8("html")], "path string", make_row_kernel(find_best_path)
    ).dropna(subset="path")
    votes = materialize(
        page_paths.groupBy("host", "path").agg(count("*").alias("votes"))
    )
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    votes_with_totals = spread_join(
        votes.filter(col("votes") >= min_votes), host_totals, ["host"], spread_by="path"
    )
    consensus_paths = votes_with_totals.filter(
        col("votes") >= min_share * col("turnout")
    )
    ranked = array_sort(collect_list(struct(-col("votes"), "path")))
    return consensus_paths.groupBy("host").agg(ranked["path"].alias("paths"))


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    paths: DataFrame | None = None,
) -> DataFrame:
    """Add the article ``text``, its ``container`` path, and a ``consensus`` flag for whether a consensus path was used.

    Character references are decoded, and block boundaries and whitespace collapse to single spaces. The first
    consensus path that contains text is used. A page that has no host or matches no consensus path falls back to
    its own best container, taking the first on a tie. If all matching paths are empty, the fallback applies only
    when that container is marked as content. Null, empty or boilerplate-only HTML produces empty text, and
    malformed markup is parsed on a best-effort basis. Pass precomputed ``paths`` from
    :func:`find_consensus_paths` to skip the voting pass.

    Every row is processed, including duplicates and rows with a null id, and empty input returns no rows.
    Texts are never truncated. Other columns are preserved unless an output column has the same name.
    """

    def extract(
        html: bytes, consensus_paths: list[str] | None
    ) -> tuple[str, str | None, bool]:
        outline = Outline.of(html.decode(errors="replace"))
        matches = [
            container
            for container in map(outline.container_at, consensus_paths or ())
            if container is not None
        ]
        for container in matches:
            if text := outline.text_of(container):
                return text, outline.path_of(container), True
        fallback = outline.best_container()
        if fallback is not None and (
            not matches or outline.elements[fallback].is_content
        ):
            return outline.text_of(fallback), outline.path_of(fallback), False
        return "", outline.path_of(matches[0]) if matches else None, bool(matches)

    host_col = unique_column_name("_host", pages)
    paths_col = unique_column_name("_paths", pages)
    paths = (
        materialize(find_consensus_paths(pages, url_col, html_col))
        if paths is None
        else paths
    )
    paths = paths.select(col("host").alias(host_col), col("paths").alias(paths_col))
    pages_with_host = pages.withColumn(host_col, extract_host(col(url_col)))
    pages_with_paths = spread_join(
        pages_with_host,
        paths,
        [host_col],
        "left",
        sample=sample_for_skew(pages_with_host.select(host_col)),
    )
    fields = "text string, container string, consensus boolean"
    return with_fields(
        pages_with_paths,
        [utf8(html_col), col(paths_col)],
        fields,
        make_row_kernel(extract),
    ).drop(host_col, paths_col)
