"""Reusable table operators built from Spark DataFrame operations."""

from quarry.operators.components import connected_components
from quarry.operators.dedup import drop_copies, stack_by_name
from quarry.operators.ordering import first_row, head_and_tail, top_k
from quarry.operators.profiling import column_profile, table_profile

__all__ = [
    "connected_components",
    "column_profile",
    "drop_copies",
    "first_row",
    "head_and_tail",
    "stack_by_name",
    "table_profile",
    "top_k",
]
