"""Where data comes from: raw landed tables, relational sources, dated landings."""

from lifeflow.sources.raw import RAW_TABLES, read_raw, read_raw_tables
from lifeflow.sources.schemas import DECLARED_SCHEMAS

__all__ = ["DECLARED_SCHEMAS", "RAW_TABLES", "read_raw", "read_raw_tables"]
