"""Training-data operators: quality, deduplication, tokens, packing, filters and shards.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the landed ``documents``, ``pages`` and
``embeddings`` tables.  Nothing outside this package imports it.
"""
