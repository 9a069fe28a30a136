"""Column expressions shared by the operators.

String arguments are column names or SQL expressions defined in code. User-supplied values, such as
a requested symbol, are never interpolated into them; operators bind those with ``lit``.
"""
