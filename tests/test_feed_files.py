"""Feeds load identically from Parquet, CSV and JSON. All malformed lines are synthetic."""

import csv
import random
from decimal import Decimal

import pytest

from claimflow.plans import intake
from claimflow.sources.csv_files import write_csv
from claimflow.sources.csv_records import read_lines
from claimflow.sources.feed_files import read_csv_feed
from claimflow.sources.tables import MissingColumnsError, read_table
from tests.helpers import assert_same_rows, settings, values

HEADER = "claim_id,amount,source_system,contract_source_system,contract_id,claim_type,date_of_loss,creation_date"
OTHER_FIELDS = ",".join(f'"{name}":null' for name in HEADER.split(",")[2:])


@pytest.mark.parametrize(
    ("job", "feed"),
    [(intake.load_claims, "claim_feed"), (intake.load_contracts, "contract_feed")],
)
def test_csv_and_json_feeds_load_same_rows_as_parquet(
    spark, data_root, tmp_path, job, feed
):
    data_dir = f"{data_root}/sf0.01"
    feed_df = read_table(spark, data_dir, feed).repartition(2)
    expected = job(spark, data_dir).toArrow()
    write_csv(feed_df, f"{tmp_path}/csv/{feed}.csv")
    feed_df.write.json(f"{tmp_path}/json/{feed}.json")
    for file_format in ("csv", "json"):
        assert_same_rows(
            job(spark, [f"{tmp_path}/{file_format}", f"{data_root}/sf0.001"]), expected
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_csv_lines_are_quarantined_with_raw_text(spark, tmp_path, line_end):
    bad_lines = {
        "2,CL_2,2": "field_count",
        "3,CL_3,3,5,,,,,,": "field_count",
        "x,CL_4,4,,,,,,": "bad_line_id",
    }
    lines = [
        f"line_id,{HEADER}",
        '1,"CL_1,\nb",1.5,,,,,,',
        *bad_lines,
        "5,CL_5,five,,,,,,",
    ]
    (tmp_path / "claim_feed.csv").write_bytes(line_end.join([*lines, ""]).encode())

    loaded_df = intake.load_claims(spark, str(tmp_path), str(tmp_path / "out"))
    assert values(loaded_df, "line_id", "claim_id", "bad_columns") == [
        (1, "CL_1,\nb", ""),
        (5, "CL_5", "amount"),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "damaged_claims"))
    assert dict(values(quarantined_df, "text", "reason")) == bad_lines
    assert all(
        file.endswith("claim_feed.csv") for file in values(quarantined_df, "file")
    )


def test_unclosed_quote_invalidates_only_its_own_line(spark, tmp_path):
    lines = [
        "",
        "line_id,a,b",
        '1,"cut,x',
        "2,plain,x",
        '3,"two',
        "",
        'lines",x',
        '4,"cut,x',
        '5,"",x',
        '6,"a,b",x',
    ]
    lines += ['7,"too far', "8,8,x", "9,9,x", '10,6" pipe,x', '11,"at the end']
    (tmp_path / "feed.csv").write_text("\n".join(lines))
    feed_df = read_csv_feed(
        spark, str(tmp_path / "feed.csv"), ["a"], max_record_lines=3
    )
    expected_valid = {
        2: "plain",
        3: "two\n\nlines",
        5: "",
        6: "a,b",
        8: "8",
        9: "9",
        10: '6" pipe',
    }
    assert (
        dict(values(feed_df.filter("damage IS NULL"), "line_id", "a")) == expected_valid
    )
    assert values(
        feed_df.filter("damage IS NOT NULL"),
        "damage.line_no",
        "damage.text",
        "damage.reason",
    ) == [(line_no, lines[line_no - 1], "open_quote") for line_no in (3, 8, 11, 15)]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_file_round_trips_across_multiple_input_splits(spark, tmp_path, quoting):
    rng = random.Random(quoting)
    tokens = ['"', '"', ",", "\n", "\n", "\r\n", "\r", " ", "\\", "x", "保"]
    rows = [
        (n, *("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in "abc"))
        for n in range(3000)
    ]
    rows.append((3000, 'long "' * 20_000 + "\n", "x", "x"))
    with open(tmp_path / "feed.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, quoting=quoting)
        writer.writerows(
            [("A", "line_id", "b", "c"), *((a, n, b, c) for n, a, b, c in rows)]
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert read_lines(spark, str(tmp_path)).select("split").distinct().count() > 3
        feed_df = read_csv_feed(
            spark, str(tmp_path), ["a", "b", "c"], max_record_lines=13
        )
    assert values(
        feed_df.filter("damage IS NULL"), "line_id", "a", "b", "c"
    ) == rows and feed_df.count() == len(rows)


def test_feed_headers_must_match_ignoring_case_and_quoting(spark, tmp_path):
    for name, text in {
        "1.csv": "a,b\n1,x\n",
        "2.csv": '"A","B"\r\n\\\\N,\\N\r\n',
        "3.csv": "",
    }.items():
        (tmp_path / name).write_bytes(text.encode())
    assert values(read_csv_feed(spark, str(tmp_path), ["a", "b"]), "a", "b") == [
        ("1", "x"),
        ("\\N", None),
    ]
    (tmp_path / "4.csv").write_text("b,a,a\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv_feed(spark, str(tmp_path), ["a"])
    with pytest.raises(ValueError, match="repeats a"):
        read_csv_feed(spark, str(tmp_path / "4.csv"), ["a"])


def test_json_feed_quarantines_malformed_or_nested_lines_and_preserves_precision(
    spark, tmp_path
):
    bad_lines = {
        '{"claim_id":"CL_2","amo': "malformed",
        "[1]": "malformed",
        '{"amount":{"net":1}}': "bad_value",
    }
    lines = [
        f'{{"claim_id":"CL_1","amount":99999999999.99999,{OTHER_FIELDS}}}',
        "",
        *bad_lines,
        '{"claim_id":""}',
    ]
    (tmp_path / "claim_feed.json").write_text("\n".join(lines))

    loaded_df = intake.load_claims(spark, str(tmp_path), str(tmp_path / "out"))
    assert values(loaded_df, "claim_id", "amount") == [
        ("", None),
        ("CL_1", Decimal("99999999999.99999")),
    ]
    assert len(set(values(loaded_df, "line_id"))) == 2
    assert (
        dict(
            values(
                spark.read.parquet(str(tmp_path / "out" / "damaged_claims")),
                "text",
                "reason",
            )
        )
        == bad_lines
    )


@pytest.mark.parametrize(
    ("file", "text"),
    [
        ("claim_feed.csv", HEADER.replace("amount", "sum")),
        ("claim_feed.json", f'{{"claim_id":"",{OTHER_FIELDS}}}'),
    ],
    ids=["csv", "json"],
)
def test_feed_with_missing_column_raises_and_writes_nothing(
    spark, tmp_path, file, text
):
    (tmp_path / file).write_text(f"{text}\n")
    with pytest.raises(MissingColumnsError, match="amount"):
        intake.load_claims(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
