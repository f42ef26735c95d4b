"""Preparing text for language-model training.

Tokenizing, chat formatting, near-duplicate search, personal-data and
toxicity filters, quality rules, licence scans, sequence packing and shard
assignment. Operators take and return DataFrames; ``jobs`` applies them to
the tables in a folder.
"""
