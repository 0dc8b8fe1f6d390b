"""Preparing text corpora for language-model training: one module per
operator, and ``queries`` with the jobs over a folder of tables."""
