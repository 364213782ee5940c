"""Column expressions shared by the operators; all are built-in Spark expressions."""

from restock.functions.quantities import (
    checked_int,
    is_int_text,
    is_invalid_int_text,
    lenient_int,
    order_quantity_expr,
    raw_demand_expr,
    round_up_to_pack,
)
from restock.functions.text import date_text, is_data_file, lake_path_parts, store_of_order

__all__ = [
    "checked_int",
    "date_text",
    "is_data_file",
    "is_int_text",
    "is_invalid_int_text",
    "lake_path_parts",
    "lenient_int",
    "order_quantity_expr",
    "raw_demand_expr",
    "round_up_to_pack",
    "store_of_order",
]
