"""Corpus preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenization.

Each operator takes DataFrames and input column names. `queries` applies the operators to the
tables in a data directory. The rest of the library does not depend on this package.
"""
