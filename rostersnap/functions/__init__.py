"""Column expressions shared by the operators."""

from rostersnap.functions.dates import compact_date, is_compact_date
from rostersnap.functions.names import authority_key, clean_column_name
from rostersnap.functions.snapshots import name_date, name_date_text

__all__ = [
    "authority_key",
    "clean_column_name",
    "compact_date",
    "is_compact_date",
    "name_date",
    "name_date_text",
]
