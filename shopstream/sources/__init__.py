"""Readers of the raw feeds and of the tables the jobs keep."""
