"""Preparing text for language-model training: cleaning, de-duplication, mixing, encoding and search.

Every operator takes and returns DataFrames; :mod:`slopefit.llm.jobs` applies them to whole tables.
"""
