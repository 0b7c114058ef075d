"""Tests for scalar parsing and mapping rules with ANSI mode on and off. All invalid inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnotnull

from claimflow.functions import codes, parsing
from claimflow.functions.claim_ids import id_prefix, id_stem, stem_form, stem_number
from claimflow.functions.json_text import (
    json_field,
    json_kind,
    json_string,
    with_json_fields,
)
from claimflow.schemas import LONG, TEXT, table
from tests.helpers import make_df, records, settings, utc

RULES = {
    "prefix": (id_prefix, {"MIG_A_9": "MIG_A_", "cl_7": "", "RXF1": "RXF", None: None}),
    "stem": (
        id_stem,
        {
            "CL_007": "007",
            "CLAIM_7": "7",
            "cl_7": "cl_7",
            "CL-5": "-5",
            "CL_": "",
            "CL_1_A": "1_A",
        },
    ),
    "number": (
        stem_number,
        {
            "007": 7,
            "-5": -5,
            " +7\t": 7,
            "2147483647": 2147483647,
            "2147483648": None,
            "12.5": None,
            "1e3": None,
        }
        | {"1_2": None, "٣": None, "\x017": None, "": None, None: None},
    ),
    "form": (
        stem_form,
        {
            None: "null",
            "": "empty",
            "7 ": "other",
            "-1": "other",
            "02147483648": "too_large",
            "00": "padded",
            "0": "number",
        },
    ),
    "type": (
        codes.transaction_type,
        {
            "1": "Private",
            "2": "Corporate",
            "02": "Unknown",
            " 2": "Unknown",
            "": "Unknown",
            None: "Unknown",
        },
    ),
    "direction": (
        codes.transaction_direction,
        {
            "CL7": "COINSURANCE",
            "RX_7": "REINSURANCE",
            "cl_7": "UNKNOWN",
            " CL_7": "UNKNOWN",
            None: "UNKNOWN",
        },
    ),
    "id": (
        parsing.parse_id,
        {
            "+007": 7,
            "-9223372036854775808": -(2**63),
            "9223372036854775808": None,
            "7\n": None,
            "7.0": None,
            "": None,
        },
    ),
    "amount": (
        parsing.parse_amount,
        {
            "1.000005": Decimal("1.00001"),
            "-1.000005": Decimal("-1.00001"),
            "1.00000" + "4" + "9" * 60: Decimal(1),
        }
        | {
            "99999999999.999994": Decimal("99999999999.99999"),
            "99999999999.999995": None,
            "1e3": None,
            ".5": None,
        },
    ),
    "dotted date": (
        parsing.parse_dotted_date,
        {
            "1.2.2021": date(2021, 2, 1),
            "10.10.1582": date(1582, 10, 10),
            "31.02.2021": None,
            "01.02.21": None,
        }
        | {"29.2.1900": None, "1.1.0000": None, "": None, None: None},
    ),
    "dotted time": (
        parsing.parse_dotted_time,
        {
            "1.2.2021 3:4": utc(2021, 2, 1, 3, 4),
            "14.3.2021 2:30": utc(2021, 3, 14, 2, 30),
            "1.2.2021 24:00": None,
        },
    ),
    "iso time": (
        parsing.parse_iso_time,
        {
            "2022-1-7 4:5:6": utc(2022, 1, 7, 4, 5, 6),
            "2022-01-17T14:45:00": None,
            "2022-01-17 14:45:60": None,
        },
    ),
    "offset time": (
        parsing.parse_offset_time,
        {
            "2022-01-17T14:45:00.000+01:00": utc(2022, 1, 17, 13, 45),
            "2022-01-17T14:45Z": utc(2022, 1, 17, 14, 45),
        }
        | {
            "2022-01-17T14:45:00-0130": utc(2022, 1, 17, 16, 15),
            "2022-01-17T14:45:00": None,
            "2022-02-30T00:00:00Z": None,
        },
    ),
}


def texts(spark, inputs):
    return make_df(
        spark,
        table(id=LONG, text=TEXT),
        [{"id": index, "text": text} for index, text in enumerate(inputs)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", RULES)
def test_rule_returns_expected_values(spark, rule, ansi):
    rule_fn, cases = RULES[rule]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = records(
            texts(spark, cases).select("id", rule_fn(col("text")).alias("value"))
        )
    assert dict(zip(cases, (row["value"] for row in results))) == cases


def test_strict_parser_preserves_nulls_and_includes_invalid_input_in_error(spark):
    parsed_col = parsing.make_strict_parser(parsing.parse_dotted_date)(col("text"))
    assert [
        row[0] for row in texts(spark, ["1.2.2021", None]).select(parsed_col).collect()
    ] == [date(2021, 2, 1), None]
    with pytest.raises(PySparkException, match="cannot read: 31.2.2021"):
        texts(spark, ["31.2.2021"]).select(parsed_col).collect()


def test_json_parser_accepts_only_single_well_formed_object(spark):
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{}',
        '{"a":1}]',
        '{"a":1,}',
        '{"a":NaN}',
        "{'a':1}",
        '{"a":"x\ny"}',
    ]
    non_objects = ["[]", "[{}]", "null", "1", '""', " ", "", None]
    parsed_df = with_json_fields(
        texts(spark, [*malformed, *non_objects, " {}\n"]), "text"
    )
    assert [
        row.text
        for row in parsed_df.filter(isnotnull("fields")).select("text").collect()
    ] == [" {}\n"]


def test_json_value_types_and_duplicate_keys(spark):
    cases = {
        '{"a":"1"}': ("string", "1"),
        '{"a":1e3}': ("number", None),
        '{"a":null}': ("null", None),
    }
    cases |= {
        '{"a":[1]}': ("other", None),
        '{"a":false}': ("other", None),
        '{"a":1,"b":2,"a":"last"}': ("string", "last"),
    }
    value = json_field(col("fields"), "a")
    result_df = with_json_fields(texts(spark, cases), "text").select(
        "text", json_kind(value), json_string(value)
    )
    assert {
        text: (json_type, string_value)
        for text, json_type, string_value in result_df.collect()
    } == cases
