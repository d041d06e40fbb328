"""Analyses and jobs, grouped by domain.

In each package, the modules define DataFrame transformations, and `queries` runs them
against a data directory. Each `<query>.sql` file is a reference implementation in plain DuckDB
SQL; the tests compare the two results.
"""
