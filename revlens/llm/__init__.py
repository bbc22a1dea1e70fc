"""Operators for preparing language-model training data on Spark.

Sharding, quality scoring, tokenising, near-duplicate removal, personal data and secret scans,
HTML text extraction, benchmark decontamination and repeated-line removal. Each operator is a
module of its own; ``queries`` applies them to the tables of a data folder.
"""
