"""Structured Streaming jobs over the landing directories.

Scrapers deliver duplicates and rows that are days late, and every row must be processed. The streams therefore
use no watermarks, and their output is independent of batch boundaries and batch order. State that grows only
with the number of series is kept in Spark's state store. State that grows with every row is kept in price
store tables, where each batch reads only the data it affects.
"""
