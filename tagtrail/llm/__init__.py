"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``runs`` binds
them to a folder of input tables. Tables are ``documents`` (doc_id, text, lang,
source, n_chars), ``labels``, ``benchmark``, ``embeddings`` and ``pages``.
"""
