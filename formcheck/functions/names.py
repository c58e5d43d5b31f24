"""Helpers for referencing columns whose names come from the data."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name. ``F.col`` would parse a dot as a nested field."""
    return col(quote_identifier(name))
