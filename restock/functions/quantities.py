"""Integer text parsing and the ordering arithmetic.

Stock quantities arrive as text.  A valid quantity is an optional minus sign
followed by ASCII digits; anything else (empty text, ``n/a``, ``1,200``,
``12.5``, ``4O``, padded numbers) is invalid.  NULL is neither valid nor
invalid: it simply adds nothing to a sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text match of an optional minus and digits; \z also rejects a trailing newline.
INT_TEXT_PATTERN = r"^-?[0-9]+\z"


def is_int_text(c: Column, type_name: str = "long") -> Column:
    """True when the text is an optional minus and digits that fits ``type_name``; NULL for NULL."""
    return c.rlike(INT_TEXT_PATTERN) & c.try_cast(type_name).isNotNull()


def is_invalid_int_text(c: Column, type_name: str = "long") -> Column:
    """True for a non-NULL text that is not a valid integer; never NULL."""
    return c.isNotNull() & ~F.coalesce(is_int_text(c, type_name), F.lit(False))


def lenient_int(c: Column, type_name: str = "long") -> Column:
    """The integer value of a valid text, else NULL."""
    return F.when(is_int_text(c, type_name), c.cast(type_name))


def checked_int(c: Column, what: str, type_name: str = "long") -> Column:
    """The integer value of a valid text, NULL for NULL, and a task failure otherwise.

    The failure is raised inside the Spark job, so a day holding bad stock text
    produces no rows at all rather than a partial result.
    """
    message = F.concat(F.lit(f"invalid integer text in {what}: '"), c, F.lit("'"))
    return (
        F.when(c.isNull(), F.lit(None).cast(type_name))
        .when(is_int_text(c, type_name), c.cast(type_name))
        .otherwise(F.raise_error(message).cast(type_name))
    )


def raw_demand_expr(demand: Column, safety_stock: Column, available: Column, reserved: Column) -> Column:
    """max(0, demand + safety stock - (available - reserved)); NULL without a safety stock.

    Net stock may be negative, which raises the need.
    """
    need = demand + safety_stock.cast("long") - (available - reserved)
    return F.when(safety_stock.isNotNull(), F.greatest(F.lit(0).cast("long"), need))


def round_up_to_pack(qty: Column, pack_size: Column) -> Column:
    """qty rounded up to a whole number of packs, in exact integer arithmetic.

    NULL when the pack size is NULL.  A pack size of 0 or below has no
    meaning; the master-data checks report it and the rounding yields NULL.
    """
    pack = pack_size.cast("long")
    top = qty.cast("long") + pack - 1
    return F.when(pack > 0, top - top % pack)


def order_quantity_expr(raw_demand: Column, min_order_qty: Column, pack_size: Column) -> Column:
    """0 without a need; the MOQ when the need is below it; else the need in whole packs.

    The MOQ is not itself rounded to a pack, and a NULL MOQ never applies.
    """
    return (
        F.when(raw_demand == 0, F.lit(0).cast("long"))
        .when(raw_demand < min_order_qty, min_order_qty.cast("long"))
        .otherwise(round_up_to_pack(raw_demand, pack_size))
    )
