"""Table operators. Each takes and returns DataFrames.

A corpus is any DataFrame with the string columns ``category`` and ``review_text``.
"""
