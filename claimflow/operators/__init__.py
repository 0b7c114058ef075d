"""Core pipeline logic, implemented as DataFrame transformations."""
