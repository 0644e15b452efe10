"""Prepare text corpora for language-model training: filter, deduplicate, redact, encode and pack.

The rest of the library does not depend on this package. See `queries` for predefined jobs.
"""
