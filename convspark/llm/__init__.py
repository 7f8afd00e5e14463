"""Preparing text for language-model training: deduplicate, extract, classify, tokenise, score, shard and pack.

Every operator is a function ``DataFrame -> DataFrame`` in a module of its own;
``jobs`` applies them to whole tables of a data folder.
"""
