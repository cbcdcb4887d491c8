"""Whole attribution runs built from the operators, with their stored outputs."""
