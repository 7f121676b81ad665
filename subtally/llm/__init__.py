"""Operators that turn a web crawl into training data for a language model.

Each operator takes and returns DataFrames; ``queries`` applies them to a directory of tables.
Unless documented otherwise, an operator reads only the columns listed in its docstring, treats null
text as an empty string, drops rows with a null id, deduplicates by id (see
``frames.deduplicate_by_key``), and returns no rows for empty input.
"""
