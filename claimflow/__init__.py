"""Turn insurance contracts and claims into a validated, auditable transactions ledger with Spark."""

__version__ = "0.1.0"
