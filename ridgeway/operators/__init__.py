"""Reusable DataFrame transformations that are independent of how their input is stored.

The `by` argument lists grouping columns, which must not contain nulls. If omitted, the whole input is one group.
"""
