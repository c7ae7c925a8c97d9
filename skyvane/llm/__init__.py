"""Preparation of text corpora for language-model training, as PySpark DataFrame jobs."""
