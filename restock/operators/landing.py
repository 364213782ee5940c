"""Checking the raw lines of the landing zone, order lines first and stock lines below.

A landing line must be exactly one JSON object.  Spark's JSON readers accept
trailing text after an object (``{"a": 1} junk`` parses), so the strict
check runs in a vectorised pandas UDF: Arrow hands each task a batch of
lines and Python's strict JSON parser classifies them.  Everything around
it (which files land, replacing lake files, the union with kept lines) is
plain DataFrame work.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from restock.functions.text import FEED_SUFFIX

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
BOM = "\ufeff"

# Result of checking one line; a StructType, so workers need no session to parse it.
LINE_CHECK = StructType(
    [
        StructField("reason", StringType(), True),
        StructField("order_id", StringType(), True),
        StructField("sku_id", StringType(), True),
        StructField("quantity_ordered", IntegerType(), True),
    ]
)


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _number(text: str) -> Decimal:
    """The exact value of a JSON number; infinite where its exponent is beyond what a decimal holds."""
    try:
        return Decimal(text)
    except ArithmeticError:
        return Decimal("Infinity")


def _whole_int(value) -> int | None:
    """The value as a 32-bit integer when it is a whole JSON number in range, else None."""
    if isinstance(value, Decimal) and INT32_MIN <= value <= INT32_MAX and value == value.to_integral_value():
        return int(value)
    return None


def _storable(text: str | None) -> str | None:
    """The text with halves of character pairs, which JSON escapes can name, replaced: no column can hold them."""
    return text and text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def check_line(text: str | None) -> tuple[str | None, str | None, str | None, int | None]:
    """Classify one landing line: ``(reason, order_id, sku_id, quantity)``.

    reason is None for a good line, ``'blank'`` for an empty one, else the
    first failing rule: not_json, bad_order_id, bad_sku, bad_quantity.
    """
    if text is None:
        return ("blank", None, None, None)
    if text.startswith(BOM):
        text = text[1:]
    if not text.strip():
        return ("blank", None, None, None)
    try:
        obj = json.loads(text, parse_constant=_reject_constant, parse_int=_number, parse_float=_number)
    except (ValueError, RecursionError):  # nesting too deep for the parser is no order line
        return ("not_json", None, None, None)
    if not isinstance(obj, dict):
        return ("not_json", None, None, None)
    order_id = obj.get("order_id")
    if not (order_id is None or isinstance(order_id, str)):
        return ("bad_order_id", None, None, None)
    sku = obj.get("sku-id")
    if not (sku is None or isinstance(sku, str)):
        return ("bad_sku", None, None, None)
    qty = obj.get("quantity_ordered")
    if qty is not None:
        qty = _whole_int(qty)
        if qty is None:
            return ("bad_quantity", None, None, None)
    return (None, _storable(order_id), _storable(sku), qty)


@F.pandas_udf(LINE_CHECK)
def check_lines(lines: pd.Series) -> pd.DataFrame:
    """Vectorised :func:`check_line` over an Arrow batch of lines."""
    rows = [check_line(v if isinstance(v, str) else None) for v in lines]
    out = pd.DataFrame(rows, columns=["reason", "order_id", "sku_id", "quantity_ordered"])
    out["quantity_ordered"] = out["quantity_ordered"].astype("Int32")
    return out


def checked_landing_lines(landing_text: DataFrame) -> DataFrame:
    """Every landing line, its other columns kept, with its check result in ``c``."""
    return landing_text.select("*", check_lines(F.col("line")).alias("c"))


def landing_line_errors(landing_text: DataFrame) -> DataFrame:
    """Quarantine of landing lines that cannot be read, with the reason."""
    checked = checked_landing_lines(landing_text)
    return checked.where(F.col("c.reason").isNotNull() & (F.col("c.reason") != "blank")).select(
        "source_file", "line_no", F.col("c.reason").alias("reason"), "line"
    )


def with_lake_file(landing_text: DataFrame, feed: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Lines of one feed's landing files (of ``dates``), with ``lake_file`` and ``landed_date`` from their path.

    Files of other feeds, or with another suffix, are rejected here.
    """
    path = F.col("source_file")
    root = f"landing/{feed}/{feed}_date="
    if dates is not None:
        # Lines of other dates go by the start of their path, which the scan can skip by.
        landing_text = landing_text.where(reduce(or_, [path.startswith(f"{root}{d.isoformat()}/") for d in sorted(set(dates))], F.lit(False)))
    # The text before the date is known, so one expression tells whether a path is a lake path, and its date.
    day = F.try_to_date(F.regexp_extract(path, f"^{root}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/[^/]+$", 1), "yyyy-MM-dd")
    own = path.endswith(FEED_SUFFIX[feed]) & day.isNotNull()
    lake_file = F.concat(F.lit("raw"), F.substr(path, F.lit(len("landing") + 1)))
    return landing_text.where(own).select("*", lake_file.alias("lake_file"), day.alias("landed_date"))


def _quarantined(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("c.reason").isNotNull() & (F.col("c.reason") != "blank")).select(
        "source_file", "line_no", F.col("c.reason").alias("reason"), "line", "lake_file"
    )


def checked_order_lines(landing_text: DataFrame, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Lines of the landing order files with their check result in ``c`` and the file's lake path."""
    return checked_landing_lines(with_lake_file(landing_text, "orders", dates))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good lines (as lake lines) and quarantine rows of checked landing lines.

    Lines take the lake path as source_file and the directory date as
    orders_date.  Quarantine rows keep the landing path and line number.
    """
    good = checked.where(F.col("c.reason").isNull()).select(
        F.col("c.order_id").alias("order_id"),
        F.col("c.sku_id").alias("sku_id"),
        F.col("c.quantity_ordered").alias("quantity_ordered"),
        F.col("lake_file").alias("source_file"),
        F.col("landed_date").alias("orders_date"),
    )
    return good, _quarantined(checked)


# --- stock files: headed CSV --------------------------------------------------

# One CSV field: without commas, or in quotes with inner ones doubled.
CSV_FIELD = r'((?:[^",][^,]*+)?+|"[^"]*+(?:""[^"]*+)*+")'
STOCK_LINE = "^" + ",".join([CSV_FIELD] * 5) + r"\z"
STOCK_FIELDS = ("warehouse_id", "sku_id", "available_quantity", "reserved_quantity")


def checked_stock_lines(landing_text: DataFrame, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Lines of the landing stock files with their fields in ``c`` and the file's lake path.

    The first line of a file is its header.  ``c.reason`` is NULL for a line of
    exactly five CSV fields, ``blank`` for headers and empty lines, else
    ``not_five_fields``.  Empty fields are NULL, white space is kept, and the
    date within the line plays no part.
    """
    line = F.col("line")
    skipped = (F.col("line_no") == 1) | line.isNull() | line.rlike(r"^\s*\z")
    reason = F.when(skipped, "blank").when(~line.rlike(STOCK_LINE), "not_five_fields")

    def field(group: int) -> F.Column:
        text = F.regexp_extract(line, STOCK_LINE, group)
        bare = F.when(text.startswith('"'), F.replace(F.substr(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))).otherwise(text)
        return F.when(bare != "", bare)

    fields = [field(i).alias(name) for i, name in enumerate(STOCK_FIELDS, 1)]
    return with_lake_file(landing_text, "stock", dates).withColumn("c", F.struct(reason.alias("reason"), *fields))


def split_checked_stock(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good lines (as lake rows) and quarantine rows of checked stock lines."""
    good = checked.where(F.col("c.reason").isNull()).select(
        *[F.col("c")[name].alias(name) for name in STOCK_FIELDS], F.col("lake_file").alias("source_file"), F.col("landed_date").alias("stock_date")
    )
    return good, _quarantined(checked)
