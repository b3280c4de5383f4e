"""Execution policy shared by all jobs: materialized intermediate tables, size checks and parallelism."""
