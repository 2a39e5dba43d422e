"""Operators that prepare a text corpus for training language models.

The input is any DataFrame of documents with an integer ``doc_id`` and a string ``text`` column.
Unless its docstring says otherwise, every operator follows this contract:

- It returns one row per input row, including duplicates. Empty input produces empty output.
- Other columns pass through unchanged. A column with the same name as an output is overwritten.
- Null text is treated as empty, and long text is never truncated.
- A null ``doc_id`` sorts last. Rows with the same ``doc_id`` have equal rank.

Executors require the ``llm`` extra's dependencies. Nothing else in the library imports this package.
"""
