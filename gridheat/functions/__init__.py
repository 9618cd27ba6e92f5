"""Column expressions and SQL functions implemented with Spark built-ins only.

Functions whose names end in `_sql` take and return SQL strings, so the DataFrame operators and the
SQL functions registered by `sql.register_functions` can share one definition.
"""
