"""Operators of a training-data pipeline over tables of documents and embeddings.

Each module holds one operator and the query that applies it to a folder of tables:
quality rules, fuzzy line removal, n-gram similarity join, source mixing, packing,
token files, language-model scoring, toxicity, quality classification and vector search.
"""
