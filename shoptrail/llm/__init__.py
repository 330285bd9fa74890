"""Text preprocessing for language model training: scoring, filtering, deduplication, mixing and packing.

Each module implements one operator that takes DataFrames and produces DataFrames or files, and ``jobs`` runs them on
stored tables. Unless an operator documents otherwise, words are delimited by ASCII whitespace and null text is treated
as an empty string. Texts of any length are read without truncation, empty input produces empty output, and extra
columns never affect the result, regardless of their names.

Nothing else in the library depends on this package.
"""
