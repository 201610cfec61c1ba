"""Operators for preparing language-model training data.

Each module holds one operator that works on any DataFrame of the stated shape;
``kiln.llm.queries`` binds them to a folder of Parquet tables.
"""
