"""Preparing text for language-model training: encoding, filtering, de-duplication, mixing and packing.

Nothing else in the library imports this subpackage.
"""
