"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface.
``starlens.llm.queries`` applies them to the tables of a corpus folder.
"""
