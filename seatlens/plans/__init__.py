"""End-to-end queries and jobs.

Each query reads the licence tables from a folder of Parquet tables and
returns a DataFrame; jobs also write tables, views and reports.
"""
