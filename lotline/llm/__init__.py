"""Text corpus preparation for language-model training: cleaning, deduplication, mixing and binary output.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` (an integer) and ``text``, ignores other
columns, treats null text as an empty string, and returns no rows for empty input. See this package's ``README.md``.
"""
