"""Brute-force Python reference implementations of the named queries, used to verify Spark results.

Each module mirrors the module of the same name in `shelfmark.plans`. Its public functions take
the catalogue's `Tables` and yield the expected rows.
"""
