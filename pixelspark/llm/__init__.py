"""Operators that turn a raw text corpus into training data for language models.

Every operator takes DataFrames and reads only its documented columns, so other columns can have any name.
Documents are ``(doc_id, text)`` with an integer id. Text is never truncated, and null text is treated as empty.
Rows with a null id are ignored, and empty input produces an empty result. `pixelspark.llm.queries`
applies the operators to a directory of tables.
"""
