"""restock: a PySpark engine for daily retail replenishment.

From point-of-sale order lines, warehouse stock snapshots and product,
supplier and warehouse master data it works out how much of each product
to buy from each supplier, applies minimum order quantities and pack
sizes, reports data exceptions, and keeps a dated archive of every run.

Every operator is a function from DataFrames to DataFrames, so Catalyst
plans and Spark executes the whole job; I/O lives in ``restock.sources``
and named jobs over a folder of tables in ``restock.plans``.
"""

__version__ = "0.1.0"
