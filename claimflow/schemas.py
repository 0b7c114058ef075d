"""Fixed schemas and key columns for all tables. Keys are declared but not enforced."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()
MONEY = DecimalType(16, 5)
MONEY_TOTAL = DecimalType(26, 5)


def table(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable columns from the fields of ``parts``, followed by ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _to_feed_schema(typed_schema: StructType) -> StructType:
    return table(line_id=LONG, **dict.fromkeys(typed_schema.names, TEXT))


CONTRACTS = table(
    source_system=TEXT,
    contract_id=LONG,
    contract_type=TEXT,
    insured_period_from=DATE,
    insured_period_to=DATE,
    creation_date=TIME,
)
CLAIMS = table(
    source_system=TEXT,
    claim_id=TEXT,
    contract_source_system=TEXT,
    contract_id=LONG,
    claim_type=TEXT,
    date_of_loss=DATE,
    amount=MONEY,
    creation_date=TIME,
)
TRANSACTIONS = table(
    contract_source_system=TEXT,
    contract_source_system_id=LONG,
    source_system_id=INT,
    transaction_type=TEXT,
    transaction_direction=TEXT,
    conformed_value=MONEY,
    business_date=DATE,
    creation_date=TIME,
    system_timestamp=TIME,
    nse_id=TEXT,
)
LEDGER = table(TRANSACTIONS, batch_no=INT)
CLAIM_BATCHES = table(
    table(arrival_id=LONG, batch_no=INT, delivery_id=LONG, received_at=TIME), CLAIMS
)
CONTRACT_BATCHES = table(
    table(change_id=LONG, batch_no=INT, received_at=TIME), CONTRACTS
)

INPUT_TABLES = {
    "contracts": CONTRACTS,
    "claims": CLAIMS,
    "ledger": LEDGER,
    "contract_feed": _to_feed_schema(CONTRACTS),
    "claim_feed": _to_feed_schema(CLAIMS),
    "claim_batches": CLAIM_BATCHES,
    "contract_batches": CONTRACT_BATCHES,
    "export_lines": table(line_id=LONG, json_line=TEXT),
    "deliveries": table(
        delivery_id=LONG,
        batch_no=INT,
        received_at=TIME,
        declared_rows=LONG,
        declared_blank_types=LONG,
    ),
    "digest_replies": table(
        request_id=LONG,
        lookup_text=TEXT,
        requested_at=TIME,
        http_status=INT,
        reply_body=TEXT,
    ),
    "source_systems": table(source_system=TEXT, source_label=TEXT),
    "quarantine_decisions": table(
        decision_id=LONG, arrival_id=LONG, decision=TEXT, decided_at=TIME
    ),
}

CONTRACT_KEY = ["source_system", "contract_id"]
CLAIM_KEY = ["source_system", "claim_id", "contract_source_system", "contract_id"]
TRANSACTION_KEY = ["contract_source_system", "contract_source_system_id", "nse_id"]
# The same key reordered for faster sorting, with the highest-cardinality column first.
TRANSACTION_KEY_BY_DIGEST = TRANSACTION_KEY[::-1]

# Foreign keys from claims and stored transactions to contracts.
CLAIM_CONTRACT_KEY = ["contract_source_system", "contract_id"]
TRANSACTION_CONTRACT_KEY = ["contract_source_system", "contract_source_system_id"]

# Non-key transaction data. Rows with the same key and payload are duplicates, regardless of ``system_timestamp``.
TRANSACTION_PAYLOAD = [
    name
    for name in TRANSACTIONS.names
    if name not in (*TRANSACTION_KEY, "system_timestamp")
]
TRANSACTION_CLASS = ["transaction_type", "transaction_direction"]
REQUIRED_TRANSACTION_COLUMNS = [*TRANSACTION_KEY, "transaction_type"]
OPTIONAL_TRANSACTION_COLUMNS = [
    "transaction_direction",
    "conformed_value",
    "business_date",
    "creation_date",
    "system_timestamp",
]

CONTRACT_TERMS = ["contract_type", "insured_period_from", "insured_period_to"]
ARRIVAL_ORDER = ["batch_no", "arrival_id"]
