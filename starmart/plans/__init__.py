"""The data mart's jobs and reports, with one package per subject area.

Each package contains the business logic, as functions over DataFrames and warehouses; ``queries``,
which runs that logic on a data folder; and ``sql``, an independent DuckDB implementation.
"""
