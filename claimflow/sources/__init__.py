"""Readers and writers for input tables, output formats and the stored ledger."""
