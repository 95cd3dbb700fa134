"""The batch jobs. Each takes a session and a source, and returns its result as a DataFrame.

A source is a folder of exports, a warehouse folder or a `Shop`. Jobs that store something also
take a `target` folder. Beside a job lies NAME.sql, which states the same result in plain
DuckDB SQL; the tests compare the two.
"""
