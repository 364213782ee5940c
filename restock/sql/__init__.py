"""Reference SQL of the queries (DuckDB dialect), used by the tests as an independent check."""

from restock.sql.reference import REFERENCE_SQL

__all__ = ["REFERENCE_SQL"]
