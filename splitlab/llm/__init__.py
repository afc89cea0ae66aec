"""Operators that prepare training text: deduplication, extraction, scoring, scanning and tokenization.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole tables.
"""
