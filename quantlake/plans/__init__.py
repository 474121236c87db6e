"""Jobs over a folder of stored tables: each takes (spark, root) and returns a DataFrame.

Reference SQL (DuckDB dialect, tables as views under their names) sits
beside the jobs it describes, as ``*_SQL`` constants.
"""
