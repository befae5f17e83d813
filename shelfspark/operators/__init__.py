"""Batch operators: DataFrame-in, DataFrame-out transforms and the table-level queries built on them."""
