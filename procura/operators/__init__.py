"""Reusable DataFrame operators: versioning, ranking, numbering, text joins."""
