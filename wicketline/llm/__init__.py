"""Preparing text corpora for language-model training.

Each module holds one operator over ``documents(doc_id, text, ...)``, ``pages(page_id, url)``
or ``embeddings(vec_id, embedding)``. An operator takes DataFrames and parameters; beside it
stands a function of ``(spark, root)`` that applies it to a whole table.
"""
