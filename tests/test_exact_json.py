"""JSON parsing preserves numeric precision and requires the entire input to be a single object."""

import json
from decimal import Decimal

from claimflow.operators.lookups import parse_replies
from claimflow.operators.published_lines import parse_published_lines
from tests.helpers import make_df, values

# The malformed response bodies are synthetic.
BODIES = {
    '{"Digest":"x","m":{"a":1,"a":2}}': ("ok", "x"),
    '{"n":[-0.5e+3,"7",true],"Digest":"a\\"1\\\\","Digest\\u0020":2}': ("ok", 'a"1\\'),
    json.dumps({"pad": ["\n1"] * 20_000, "Digest": "#1"}): ("ok", "#1"),
    '{"Digest":"x"},{"claimflow.end-of-text":0}] junk': ("bad_body", None),
    '{"Digest":"x"},{"end":0}] junk': ("bad_body", None),
    '{"Digest":"x","m":{1:2}}': ("bad_body", None),
    '{"Digest":"x","m":[01]}': ("bad_body", None),
    '{"Digest":"x","m":1.}': ("bad_body", None),
}
AMOUNTS = {
    "9.999999999999999e10": "99999999999.99999",
    "1.00000000000000000000000000000000000000000": "1",
    "-1200E-7": "-0.00012",
    "0e-99999999999": "0",
    "100": "100",
    "1.0000000000000000000000001": None,
    "12.345678": None,
    "1e11": None,
    "1e-999999999": None,
    '"1.5"': None,
}


def test_reply_body_must_be_single_valid_json_object(spark):
    rows = [
        {"request_id": n, "http_status": 200, "reply_body": body}
        for n, body in enumerate(BODIES)
    ]
    actual = values(
        parse_replies(make_df(spark, "digest_replies", rows)),
        "request_id",
        "verdict",
        "digest",
    )
    assert [row[1:] for row in actual] == list(BODIES.values())


def test_amounts_are_parsed_exactly_or_rejected(spark):
    base_fields = '"CONTRACT_SOURCE_SYSTEM":"E","CONTRACT_SOURCE_SYSTEM_ID":1,"NSE_ID":"k","other":{"a":1,"a":2}'
    rows = [
        {"line_id": n, "json_line": f'{{{base_fields},"CONFORMED_VALUE":{text}}}'}
        for n, text in enumerate(AMOUNTS)
    ]
    actual = values(
        parse_published_lines(make_df(spark, "export_lines", rows)),
        "line_id",
        "status",
        "conformed_value",
    )
    assert [row[1:] for row in actual] == [
        ("ok", Decimal(x)) if x else ("bad_value", None) for x in AMOUNTS.values()
    ]
