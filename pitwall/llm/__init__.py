"""Prepare language model training data from a document corpus.

The operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, null text
is treated as empty, text is not truncated, empty input produces empty output, extra columns
pass through, and output columns overwrite input columns of the same name.

Nothing else in the library imports this package.
"""
