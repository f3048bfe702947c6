"""Typed readers for the raw racing feeds and Parquet writers for the tables built from them."""
