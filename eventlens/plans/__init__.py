"""E-commerce analytics, with one package per domain.

In each package, ``reports`` contains DataFrame transformations, ``jobs`` contains the jobs that
maintain tables, and ``queries`` runs them against a log directory. Each ``.sql`` file is a DuckDB
reference implementation of the query with the same name; the tests check that their results match.
"""
