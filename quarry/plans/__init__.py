"""Composed jobs. Functions named like the tables they produce take (spark, tables_dir)."""
