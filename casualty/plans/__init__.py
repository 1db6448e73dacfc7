"""Composed jobs and named queries over a folder of tables."""
