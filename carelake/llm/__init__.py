"""Operations for building language-model training data from a table of documents.

Every operator takes DataFrames with ``doc_id`` and ``text`` (other columns are
ignored or passed through untouched) and does its work in Spark tasks. A null text
counts as empty unless an operator says otherwise.
"""
