"""Text corpus preprocessing for language model training.

Each operator is a module that takes and returns DataFrames; ``queries`` applies them to a
directory of tables. Nothing else in the library imports this subpackage.

Unless documented otherwise, documents have ``doc_id`` and ``text`` columns, null text is treated
as empty, empty input produces empty output, and output columns overwrite input columns of the
same name.
"""
