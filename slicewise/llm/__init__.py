"""Operators for preparing text corpora: tokenising, scoring, de-duplicating, redacting, archiving.

Nothing else in the library depends on this subpackage.
"""
