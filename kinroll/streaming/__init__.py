"""Structured Streaming versions of the recurring jobs.

Late data must always be processed, so these queries cannot use watermarks, and state held in Spark's
state store would grow without bound. State is kept in committed Parquet datasets instead, and each
micro-batch reads only the part that it can affect.
"""
