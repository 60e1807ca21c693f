"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames and the job that applies it to
the corpus tables under a root folder (``documents``, ``embeddings``,
``pages``, ``benchmark``, ``labels``). Nothing else in the library depends on
this subpackage.
"""
