"""Typed reads of the raw inputs, stored result tables and the CSV export."""
