"""Scalar column expressions: text cleaning, number parsing, labels and hashes."""
