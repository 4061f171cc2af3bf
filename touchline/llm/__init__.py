"""Operators for large-scale training text: filtering, de-duplication, extraction, scoring and encoding.

Every operator takes and returns DataFrames. ``queries`` applies them to whole tables.
"""
