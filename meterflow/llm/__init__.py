"""Operators that clean, deduplicate and pack a text corpus into training data.

Nothing else in meterflow imports this package. Its README lists the operators.
"""
