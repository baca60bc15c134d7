"""Preparation of training text at scale: scoring, deduplication, redaction, tokens, packing.

Each module holds one operator that takes a DataFrame and the names of its columns;
``queries`` applies the operators to a folder of tables. Nothing else in the package
imports this subpackage.
"""
