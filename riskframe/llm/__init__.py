"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames: URL rules, sharding, benchmark
decontamination, revisit resolution, language identification, main-text
extraction, personal data, source mixing, line quality, near duplicates,
periodic runs, manifests and nearest neighbours.  ``jobs`` applies them to the
tables of a folder.
"""
