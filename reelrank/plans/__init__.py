"""Whole jobs and table-level entry points: each reads the raw tables from a folder and runs one plan."""
