"""Parsing landed HTML into rows: tables, headers, prices, rates and currency lists.

Each page is a single row and is parsed independently, so parsing needs no shuffle and a source with
many pages does not cause skew.
"""
