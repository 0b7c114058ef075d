"""Generate small input tables with frequent edge-case values and key collisions.

All data, including the malformed JSON and invalid feed values, is synthetic.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.helpers import utc

SYSTEMS = (
    ["POL_A"] * 8
    + ["POL_B"] * 3
    + ["pol_a", " POL_B ", "", "a/b=c%20", "pöl", "PÖL", None]
)
CONTRACT_IDS = [1] * 8 + [
    2,
    3,
    7,
    -7,
    -8,
    0,
    10,
    17,
    27,
    117,
    2**63 - 1,
    -(2**63),
    None,
]
CLAIM_IDS = [
    *[
        "CL_7",
        "CL_7",
        "RX_7",
        "CL_8",
        "CL_9",
        "RXF10",
        "CL_007",
        "7",
        "CL_0",
        "CL_00",
        "cl_7",
        "CL-5",
        "CL_+5",
    ],
    *[
        "CL_",
        "",
        "CL_ 7 ",
        "CL_7\n",
        "CL_1_2",
        "CL_1.5",
        "CL_1e3",
        "RX_2147483647",
        "RX_2147483648",
        "CL_٣",
    ],
    *["RX_7保険", "CL_" + "9" * 55, "CL_" + "9" * 56, "RX_" + "x" * 200, None],
]
AMOUNTS = [
    *["10", "10", "10", "0", "-10", "0.00001", "60000", "-45000.5"],
    *["99999999999.99999", "-99999999999.99999", None],
]
DATES = [
    *[
        date(2022, 12, 28) + timedelta(days=days)
        for days in (0, 3, 3, 4, 7, 11, 367, 368, 369)
    ],
    *[
        date(1900, 1, 1),
        date(2014, 6, 1),
        date(2016, 2, 29),
        date(2024, 12, 31),
        date(2099, 12, 31),
        None,
    ],
]
TIMES = [
    *[
        utc(2023, 1, 1),
        utc(2023, 1, 1),
        utc(2022, 12, 31, 23, 59, 59, 999999),
        utc(2023, 1, 1, 0, 0, 0, 500),
    ],
    *[
        utc(2023, 10, 29, 0, 30, 0, 1),
        utc(2023, 10, 29, 1, 30),
        utc(2023, 11, 5, 9, 30, 0, 5),
        utc(2024, 7, 1),
    ],
    *[
        utc(2025, 2, 22),
        utc(2025, 2, 21, 23, 59, 59, 999999),
        utc(1969, 12, 31, 23, 59, 59, 500000),
        None,
    ],
]
# Timestamps exactly two weeks apart and just over, spanning a DST transition in the session time zone.
RECEIPTS = [
    utc(2025, 3, 1),
    utc(2025, 3, 1, 0, 0, 0, 1),
    utc(2025, 3, 15),
    utc(2025, 3, 15, 0, 0, 0, 1),
    utc(2025, 4, 9),
]
CONTRACT_TYPES = ["Primary", "Primary", "Treaty", "", " ", "Traité", 'a "b",\nc', None]
DIGEST_OF_7 = "a625dc5810d8b724dd57df6f78426fe8"
DIGESTS = [
    DIGEST_OF_7,
    DIGEST_OF_7,
    DIGEST_OF_7.upper(),
    "other",
    "",
    "",
    None,
    None,
    "\\N",
    ' "a",\r\nb ',
]

ID_TEXTS = [
    *["1", "1", "001", "+1", "2", "-7", "9223372036854775807"],
    *["9223372036854775808", "1.0", " 1", "1\n", "", None],
]
DATE_TEXTS = [
    *["01.02.2021", "1.2.2021", "29.02.2020"],
    *["29.02.2021", "1.13.2021", "1.2.21", "1.1.0000", "1.2.2021 ", "", None],
]
DOTTED_TIME_TEXTS = [
    *["17.01.2022 13:42", "1.2.2021 3:4", "14.3.2021 2:30"],
    *["1.2.2021 24:00", "1.2.2021 3:60", "1.2.2021", "", None],
]
ISO_TIME_TEXTS = [
    *[
        "2022-01-17 14:45:00",
        "2021-3-14 2:30:5",
        "2022-01-17T14:45:00",
        "2022-01-17 14:45:00.5",
        "2022-01-17 24:00:00",
    ],
    *[
        "2022-02-30 00:00:00",
        "2022-01-17 14:45:60",
        "0000-00-00 00:00:00",
        "2022-01-17 14:45:00+01:00",
        "",
        None,
    ],
]
AMOUNT_TEXTS = [
    *[
        "10",
        "+10.5",
        "-0",
        "1.000005",
        "-1.000005",
        "1.0000049",
        "1.0000000",
        "0" * 45 + "1",
        "0." + "0" * 45 + "1",
    ],
    *[
        "99999999999.999994",
        "99999999999.999995",
        "9" * 45,
        "1e3",
        "1,5",
        ".5",
        "5.",
        "NaN",
        " 1",
        "",
        None,
    ],
]
REPLY_BODIES = [
    *[
        '{"Digest":"ab"}',
        ' {\n"Form":1, "Digest" : "c\\u0064"}\n',
        "{}",
        '{"Digest":null}',
        '{"Digest":""}',
    ],
    *[
        '{"digest":"x"}',
        '{"Data":{"Digest":"x"}}',
        '{"Digest":{"a":1}}',
        '["x"]',
        '{"Digest":"x"',
    ],
    *[
        '{"Digest":"x"} more',
        "{'Digest':'x'}",
        '{"Digest":"x"},{"Digest":"y"}',
        "null",
        '"text"',
        "<html>",
        "",
        None,
    ],
]
FIELD_VALUES = {
    "CONTRACT_SOURCE_SYSTEM": ['"Europe 3"'] * 8 + ['""', "3"],
    "CONTRACT_SOURCE_SYSTEM_ID": ["1"] * 8
    + ["2", "-7", '"1"', "1.0", "9223372036854775808"],
    "SOURCE_SYSTEM_ID": ["7"] * 12 + ["-5", "2147483648", "true"],
    "TRANSACTION_TYPE": ['"Private"'] * 14 + ['["Private"]'],
    "TRANSACTION_DIRECTION": ['"UNKNOWN"', '""'],
    "CONFORMED_VALUE": ["10.50000", "10", "-0.00001", "99999999999.99999"] * 4
    + ["100000000000.0", '"10"'],
    "BUSINESS_DATE": ['"2021-02-14"'] * 12 + ['"14.02.2021"', '"2021-02-30"'],
    "CREATION_DATE": ['"2021-10-31T02:30:00.000+01:00"', '"2021-10-31T02:30:00Z"'] * 6
    + ['"2021-10-31T02:30:00"', "5"],
    "SYSTEM_TIMESTAMP": [
        '"2022-04-01T04:24:12.526+02:00"',
        '"2022-04-01T03:24:12.526001+01:00"',
    ],
    "NSE_ID": [json.dumps(digest) for digest in DIGESTS],
    "nse_id": ['{"a":[1]}'],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    choice = random.Random(seed).choice

    def make_amount() -> Decimal | None:
        text = choice(AMOUNTS)
        return text and Decimal(text)

    def make_contract() -> dict:
        return {
            "source_system": choice(SYSTEMS),
            "contract_id": choice(CONTRACT_IDS),
            "contract_type": choice(CONTRACT_TYPES),
            "insured_period_from": choice(DATES),
            "insured_period_to": choice(DATES),
            "creation_date": choice(TIMES),
        }

    def make_claim() -> dict:
        return {
            "source_system": choice(["CLM_A", "CLM_A", "CLM_A", "CLM_B", "", None]),
            "claim_id": choice(CLAIM_IDS),
            "contract_source_system": choice(SYSTEMS),
            "contract_id": choice(CONTRACT_IDS),
            "claim_type": choice(["1", "2", "2", "", " 2", "02", None]),
            "date_of_loss": choice(DATES),
            "amount": make_amount(),
            "creation_date": choice(TIMES),
        }

    def make_transaction() -> dict:
        return {
            "contract_source_system": choice(["Europe 3"] * 4 + ["Elsewhere"]),
            "contract_source_system_id": choice(CONTRACT_IDS) or 0,
            "source_system_id": choice([7, 7, 8, 9, -5, 0, None]),
            "transaction_type": choice(["Corporate", "Private", "Unknown", "other"]),
            "transaction_direction": choice(
                ["COINSURANCE", "REINSURANCE", "UNKNOWN", "", None]
            ),
            "conformed_value": make_amount(),
            "business_date": choice(DATES),
            "creation_date": choice(TIMES),
            "nse_id": choice(DIGESTS),
        }

    def sample_with_duplicates(
        row_factory, pool_size: int, num_rows: int
    ) -> list[dict]:
        pool = [row_factory() for _ in range(pool_size)]
        return [dict(choice(pool)) for _ in range(num_rows)]

    def make_json_line() -> str | None:
        fields = [
            f'"{name}": {choice([*options * 9, "null"])}'
            for name, options in FIELD_VALUES.items()
            if choice(range(12))
        ]
        line = "{" + ",".join(fields) + "}"
        return choice(
            [line] * 20 + [line[:-9], line + "}", f"[{line}]", "{}", "", None]
        )

    def add_delivery_metadata(rows: list[dict], id_column: str) -> list[dict]:
        # IDs are not ordered by batch, and batch 3 also exists in the ledger.
        return [
            row
            | {
                id_column: index,
                "batch_no": choice([3, 4, 5, 9]),
                "delivery_id": choice(range(9)),
                "received_at": choice(RECEIPTS),
            }
            for index, row in enumerate(rows)
        ]

    posted_claim = {
        "claim_id": "CL_7",
        "contract_source_system": "POL_A",
        "contract_id": 1,
        "claim_type": "2",
    }
    posted_txn = {
        "contract_source_system": "Europe 3",
        "contract_source_system_id": 1,
        "source_system_id": 7,
    }
    posted_txn |= {
        "transaction_type": "Corporate",
        "transaction_direction": "COINSURANCE",
        "nse_id": DIGEST_OF_7,
    }
    valid_contracts = [
        {"source_system": system, "contract_id": 5}
        for system in ("POL_C", "POL_IDLE", " x/y=%z")
    ]
    valid_claims = [
        make_claim()
        | {"claim_id": f"CL_{n}", "contract_source_system": system, "contract_id": 5}
        for n, system in enumerate(["POL_C", "POL_C", " x/y=%z"])
    ]
    return {
        "contracts": [
            *sample_with_duplicates(make_contract, 30, 40),
            make_contract() | {"source_system": "POL_A", "contract_id": 1},
            *valid_contracts,
        ],
        "claims": sample_with_duplicates(make_claim, 400, 600) + valid_claims,
        "ledger": [
            row | {"system_timestamp": choice(TIMES), "batch_no": choice([-1, 1, 2, 3])}
            for row in [*sample_with_duplicates(make_transaction, 200, 300), posted_txn]
        ],
        "claim_batches": add_delivery_metadata(
            [*sample_with_duplicates(make_claim, 300, 600), posted_claim], "arrival_id"
        ),
        "contract_batches": add_delivery_metadata(
            sample_with_duplicates(make_contract, 25, 150), "change_id"
        ),
        "deliveries": [
            {"delivery_id": index, "batch_no": 3, "received_at": RECEIPTS[0]}
            | {
                "declared_rows": choice([0, 67, None]),
                "declared_blank_types": choice([0, None]),
            }
            for index in range(2, 20)
        ],
        "contract_feed": [
            {
                "line_id": index,
                "source_system": choice(SYSTEMS),
                "contract_id": choice(ID_TEXTS),
                "contract_type": choice(CONTRACT_TYPES),
                "insured_period_from": choice(DATE_TEXTS + DATE_TEXTS[:3] * 4),
                "insured_period_to": choice(DATE_TEXTS + DATE_TEXTS[:3] * 4),
                "creation_date": choice(DOTTED_TIME_TEXTS + DOTTED_TIME_TEXTS[:3] * 4),
            }
            for index in range(150)
        ],
        "claim_feed": [
            make_claim()
            | {
                "line_id": index * 7,
                "contract_id": choice(ID_TEXTS),
                "date_of_loss": choice(DATE_TEXTS + DATE_TEXTS[:3] * 4),
            }
            | {
                "amount": choice(AMOUNT_TEXTS),
                "creation_date": choice(ISO_TIME_TEXTS + ISO_TIME_TEXTS[:2] * 6),
            }
            for index in range(400)
        ],
        "export_lines": [
            {"line_id": index, "json_line": make_json_line()} for index in range(400)
        ],
        "digest_replies": [
            {
                "request_id": index,
                "lookup_text": (choice(CLAIM_IDS[3:]) or "").lstrip("CLRXF_"),
                "requested_at": choice(TIMES[:-1]),
                "http_status": choice([200] * 6 + [399, 400, 503, None]),
                "reply_body": choice(REPLY_BODIES),
            }
            for index in range(120)
        ],
        "quarantine_decisions": [
            {
                "decision_id": index,
                "arrival_id": choice(range(620)),
                "decided_at": choice(RECEIPTS),
            }
            | {"decision": choice(["accept"] * 5 + ["reject", "Accept", "", None])}
            for index in range(700)
        ],
        "source_systems": [
            {"source_system": "POL_A", "source_label": "North"},
            {"source_system": "", "source_label": "Blank"},
        ],
    }
