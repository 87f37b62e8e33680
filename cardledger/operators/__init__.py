"""Reusable DataFrame operators: latest-per-key, SCD-2 history, as-of join, time slicing."""
