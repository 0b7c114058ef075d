"""A multi-file table fails schema validation if any of its files has an invalid schema."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimflow.plans import intake, publishing, quality
from claimflow.sources import footers
from claimflow.sources.footers import read_file_schemas
from claimflow.sources.tables import ColumnTypeError, MissingColumnsError
from tests.helpers import make_arrow_table, claim, contract, values, write_inputs


def without_amount(rows: pa.Table) -> pa.Table:
    return rows.drop_columns("amount")


def with_float_amount(rows: pa.Table) -> pa.Table:
    return without_amount(rows).append_column("amount", [[1.5]])


def write_table_files(data_dir: Path, table_name: str, tables: list[pa.Table]) -> str:
    (data_dir / f"{table_name}.parquet").mkdir(parents=True)
    for part_no, rows in enumerate(tables):
        pq.write_table(
            rows, data_dir / f"{table_name}.parquet" / f"part {part_no}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("order", [1, -1], ids=["last", "first"])
@pytest.mark.parametrize(
    ("damage", "shown_type", "error"),
    [
        (without_amount, None, MissingColumnsError),
        (with_float_amount, "double", ColumnTypeError),
    ],
)
def test_schema_mismatch_in_one_file_blocks_publish_and_load(
    spark, tmp_path, order, damage, shown_type, error
):
    other_tables_dir = write_inputs(tmp_path / "others", contracts=[contract()])
    claims = [
        make_arrow_table("claims", [claim("CL_1")]),
        damage(make_arrow_table("claims", [claim("CL_2")])),
    ]
    data_dirs = [
        write_table_files(tmp_path / "odd", "claims", claims[::order]),
        other_tables_dir,
    ]

    report_df = publishing.validated_publish(spark, data_dirs, str(tmp_path / "out"))
    assert values(
        report_df.filter("status = 'fail'"), "table_name", "check_name", "published"
    ) == [("claims", "schema", False)]
    assert not (tmp_path / "out" / "transactions").exists()
    failed_df = quality.check_schemas(spark, data_dirs).filter(
        "table_name = 'claims' AND status = 'fail'"
    )
    assert values(failed_df, "column_name", "actual_type") == [("amount", shown_type)]

    lines = make_arrow_table("claim_feed", [{"line_id": 1}])
    with pytest.raises(error, match="amount"):
        intake.load_claims(
            spark,
            write_table_files(
                tmp_path / "feed", "claim_feed", [lines, damage(lines)][::order]
            ),
        )


def test_files_may_differ_in_column_order_and_extra_columns(spark, tmp_path):
    first, second = (
        make_arrow_table("claims", [claim(claim_id)]) for claim_id in ("CL_1", "CL_2")
    )
    second = second.select(second.column_names[::-1]).append_column(
        "remark", [["late"]]
    )
    data_dirs = [
        write_table_files(tmp_path / "in", "claims", [first, second]),
        write_inputs(tmp_path / "others", contracts=[contract()]),
    ]
    assert set(
        values(
            publishing.validated_publish(spark, data_dirs, str(tmp_path / "out")),
            "published",
        )
    ) == {True}
    assert values(
        spark.read.json(str(tmp_path / "out" / "transactions")), "SOURCE_SYSTEM_ID"
    ) == [1, 2]


def make_unreadable(file: Path) -> None:
    """Zero out a file so that reading its footer fails, preserving its size and modification time."""
    file_stat = file.stat()
    file.write_bytes(bytes(file_stat.st_size))
    os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def amount_types(spark, path: Path) -> list[str]:
    return sorted(
        schema["amount"].dataType.simpleString()
        for schema in read_file_schemas(spark, str(path))
    )


@pytest.mark.parametrize("reachable", [True, False], ids=["by Arrow", "by Spark alone"])
def test_reads_footers_only_for_new_or_modified_files(
    spark, tmp_path, monkeypatch, reachable
):
    if not reachable:
        monkeypatch.setattr(footers, "_with_footers", lambda batches: batches)
    rows = make_arrow_table("claims", [claim()])
    table_dir = tmp_path / "claims.parquet"
    write_table_files(tmp_path, "claims", [rows] * 5)
    assert amount_types(spark, table_dir) == ["decimal(16,5)"]

    for part_no in range(1, 5):
        make_unreadable(table_dir / f"part {part_no}.parquet")
    pq.write_table(with_float_amount(rows), table_dir / "part 5.parquet")
    assert amount_types(spark, table_dir) == ["decimal(16,5)", "double"]
    pq.write_table(rows, table_dir / "part 5.parquet")
    assert amount_types(spark, table_dir) == ["decimal(16,5)"]

    for file in table_dir.iterdir():
        make_unreadable(file)
    assert amount_types(spark, table_dir) == ["decimal(16,5)"]


def test_single_file_schema_is_cached_until_file_changes(spark, tmp_path):
    file = tmp_path / "claims.parquet"
    pq.write_table(make_arrow_table("claims", [claim()]), file)
    assert amount_types(spark, file) == ["decimal(16,5)"]
    make_unreadable(file)
    assert amount_types(spark, file) == ["decimal(16,5)"]
    pq.write_table(with_float_amount(make_arrow_table("claims", [claim()])), file)
    assert amount_types(spark, file) == ["double"]
