"""Operators that prepare text corpora for training language models.

Each takes a DataFrame of documents with at least `doc_id` (long) and `text` (string). Null text is treated as empty.
Extra columns do not affect an operator. When they are passed through, output columns overwrite any with the same name.
"""
