"""Shared test utilities: synthetic tables, comparison helpers and brute-force implementations of the reports."""
