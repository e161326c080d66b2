"""Operators for preparing text corpora: quality, language, packing, rules, token counts,
secrets, near duplicates, personal data, repeated passages and benchmark leaks.

Every operator takes DataFrames or columns; its text may be null, empty or very long."""
