"""Data quality checks, and audits of the rows that loads drop, merge or overwrite."""
