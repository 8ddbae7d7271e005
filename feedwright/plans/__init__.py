"""Prebuilt jobs composed from the generic operators, with one package per feed.

Each package's modules operate on DataFrames and table names. Its ``queries`` module runs them
against a directory of landing tables, through functions that take ``(spark, data_dir)``. Its
``duckdb_sql`` module provides independent reference queries in DuckDB SQL for the tests.
"""
