"""Readers and writers for Parquet tables, form exports, workbooks, CSV files and relational databases."""
