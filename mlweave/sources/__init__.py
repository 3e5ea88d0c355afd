"""Parsers that turn raw line tables into typed DataFrames.

Every parser keeps the line's ``line_id`` so that bad lines can be
quarantined and good rows traced back to their source line.
"""
