"""Map claims to the ten columns of the transactions table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from claimflow.functions import codes
from claimflow.functions.claim_ids import hash_claim_id, id_stem, stem_number
from claimflow.functions.times import run_timestamp, truncate_to_seconds
from claimflow.operators.joins import spread_join
from claimflow.operators.matching import filter_matched_claims, pair_with_contracts
from claimflow.schemas import CONTRACT_KEY


@dataclass(frozen=True)
class MappingRules:
    """Source-specific settings: the source label and the type and direction code mappings."""

    label: str = codes.DEFAULT_LABEL
    types: Mapping[str, str] = field(default_factory=codes.TRANSACTION_TYPES.copy)
    directions: Mapping[str, str] = field(default_factory=codes.DIRECTIONS.copy)


DEFAULT_RULES = MappingRules()


def transaction_columns(
    rules: MappingRules = DEFAULT_RULES, clock: Column | None = None
) -> dict[str, Column]:
    """Return the expression deriving each transaction column from a claim. ``clock`` defaults to the run timestamp."""
    claim_id = col("claim_id")
    return {
        "contract_source_system": lit(rules.label),
        "contract_source_system_id": col("contract_id"),
        "source_system_id": stem_number(id_stem(claim_id)),
        "transaction_type": codes.transaction_type(col("claim_type"), rules.types),
        "transaction_direction": codes.transaction_direction(
            claim_id, rules.directions
        ),
        "conformed_value": col("amount"),
        "business_date": col("date_of_loss"),
        "creation_date": truncate_to_seconds("creation_date"),
        "system_timestamp": run_timestamp() if clock is None else clock,
        "nse_id": hash_claim_id(claim_id),
    }


def to_transactions(
    claims: DataFrame,
    passthrough_columns: Sequence[str | Column] = (),
    rules: MappingRules = DEFAULT_RULES,
    clock: Column | None = None,
) -> DataFrame:
    """Map each claim to a transaction, with ``passthrough_columns`` first. Claims are not matched to contracts."""
    columns = transaction_columns(rules, clock)
    return claims.select(
        *passthrough_columns, *[expr.alias(name) for name, expr in columns.items()]
    )


def transactions_of(
    claims: DataFrame,
    contracts: DataFrame,
    rules: MappingRules = DEFAULT_RULES,
    clock: Column | None = None,
) -> DataFrame:
    """Join claims to contracts and return one transaction per matching pair of rows."""
    return to_transactions(
        pair_with_contracts(claims, contracts.select(CONTRACT_KEY)),
        rules=rules,
        clock=clock,
    )


def build_labelled_transactions(
    claims: DataFrame,
    contracts: DataFrame,
    source_systems: DataFrame,
    rules: MappingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build one transaction per matched claim, using its source system's label or falling back to the default."""
    labels = source_systems.withColumnRenamed("source_system", "contract_source_system")
    labelled = spread_join(
        claims, labels, ["contract_source_system"], "left", spread_by="claim_id"
    )
    columns = {
        **transaction_columns(rules),
        "contract_source_system": coalesce("source_label", lit(rules.label)),
        "label_found": isnotnull("source_label"),
    }
    return filter_matched_claims(labelled, contracts).select(
        [expr.alias(name) for name, expr in columns.items()]
    )
