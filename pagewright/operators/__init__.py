"""Relational building blocks, each a function of DataFrames and parameters."""
