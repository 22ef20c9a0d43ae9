"""Column expressions shared by batch jobs, streams and views.

Arguments are column names or SQL expressions. Functions whose name ends in ``_sql`` return SQL
text, so that catalog views can use them too; all others return a ``Column``.
"""
