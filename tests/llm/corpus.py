"""Helpers for building small synthetic test corpora."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
SYLLABLES = "an ble ch de en er ing la ment nd on ou re sh st th tion wh é ß".split()

# Tokenizer edge cases: no words, unusual whitespace, multi-byte characters and a NUL.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  Words\n",
    "a b c \x1c d",
    "ÀÉ İ 𝒳 😀\x00 x",
    "A a A a A a A",
]

# Column names that collide with the operators' internal or output columns.
COLLIDING_COLUMNS = dict.fromkeys(
    "_fields _salt _host _text _found _rank _source _shard _plan _start _paths id count key label first".split(),
    "mine",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def prose(seed: object, words: int = 80, per_line: int = 20) -> str:
    """Generate synthetic sentences deterministically from a seed."""
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + per_line]).capitalize() + "."
        for start in range(0, words, per_line)
    )


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "a"
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_documents(
    texts: list[str | None], source: str | None = "a", first_id: int = 0
) -> list[dict]:
    return [
        make_document(doc_id, text, source)
        for doc_id, text in enumerate(texts, first_id)
    ]


def table(
    spark: SparkSession,
    rows: list[dict],
    schema: pa.Schema = DOCUMENTS,
    clashing: bool = False,
) -> DataFrame:
    """Create a DataFrame with three partitions. If `clashing` is set, add columns to test name collisions."""
    if clashing:
        rows = [row | COLLIDING_COLUMNS for row in rows]
        schema = pa.schema(
            [*schema, *[pa.field(name, pa.string()) for name in COLLIDING_COLUMNS]]
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(3)


def keeps_extra_columns(rows: list[dict]) -> bool:
    return all(
        row[name] == value for row in rows for name, value in COLLIDING_COLUMNS.items()
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in collect_rows(df)}


def write_tables(folder: Path, **tables: tuple[list[dict], pa.Schema]) -> str:
    for name, (rows, schema) in tables.items():
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
