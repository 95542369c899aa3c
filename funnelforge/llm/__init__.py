"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame and a job that applies it to the
tables of a folder: URL rules, secret scans, near-duplicate sets, benchmark leaks,
quality and language classifiers, vector search, source mixtures, token files and
web archives.
"""
