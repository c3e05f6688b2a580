"""LLM training data preparation: filtering, deduplication, sanitisation and sequence packing.

The operators take a DataFrame with `doc_id bigint` and `text string`. They read no other columns
unless requested, so extra columns never cause name collisions. Operators with a `carry` parameter
pass the listed columns through; an output column overwrites a passthrough column of the same name.
"""
