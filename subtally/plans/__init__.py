"""Batch jobs. Each takes a session and a source, and returns its result as a DataFrame.

A source is a directory of Parquet tables, a JDBC URL or a warehouse. Jobs that write tables also
take a ``warehouse`` directory; without one, they write to a new temporary directory.

``sql`` defines each job's expected result in plain DuckDB SQL, which the tests use as a reference.
"""
