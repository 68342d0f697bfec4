"""Table readers with explicit schemas."""

from gridform.sources.tables import (
    Tables,
    bounded_broadcast,
    read_table,
    tolerant_select,
)
