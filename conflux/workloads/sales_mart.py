"""Monthly sales by customer region and supplier region, as a configured job over six tables.

Every order line counts: all joins keep lines whose order, customer, supplier, nation or region is unknown,
in a group with NULL in the place of what is missing. Regions are attached to orders and suppliers first,
so the lines, by far the largest table, are joined once with each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conflux.plans.jobs import run_job
from conflux.session import scratch_path, table_path
from conflux.sinks.writers import read_back

SALES_MART_TABLES = ["lineitem", "orders", "customer", "supplier", "nation", "region"]

SALES_MART_STEPS = [
    {"name": "nation_regions", "sql": """
        SELECT n_nationkey, r_name FROM nation LEFT JOIN region ON r_regionkey = n_regionkey"""},
    {"name": "placed_orders", "sql": """
        SELECT o_orderkey, CAST(trunc(o_orderdate, 'MM') AS DATE) AS month, r_name AS customer_region
        FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation_regions ON n_nationkey = c_nationkey"""},
    {"name": "placed_suppliers", "sql": """
        SELECT s_suppkey, r_name AS supplier_region FROM supplier LEFT JOIN nation_regions ON n_nationkey = s_nationkey"""},
    {"name": "monthly_sales", "sql": """
        SELECT month, customer_region, supplier_region, count(*) AS lines,
          CAST(sum(l_quantity) AS DOUBLE) AS quantity,
          CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue
        FROM lineitem LEFT JOIN placed_suppliers ON s_suppkey = l_suppkey LEFT JOIN placed_orders ON o_orderkey = l_orderkey
        GROUP BY month, customer_region, supplier_region"""},
]


def sales_mart_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job with a Parquet sink and return the table read back."""
    sink = {"name": "sales_mart", "type": "parquet", "options": {"path": scratch_path(spark, "sales-mart")}}
    sources = [{"name": t, "type": "parquet", "options": {"path": table_path(tables_dir, t)}} for t in SALES_MART_TABLES]
    run_job(spark, {"source": sources, "transformations": SALES_MART_STEPS, "sink": sink}, "sales_mart_monthly")
    return read_back(spark, sink)


# The same table with every name looked up per order line.
SALES_MART_MONTHLY_DUCKDB_SQL = """
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, cr.r_name AS customer_region, sr.r_name AS supplier_region,
  count(*) AS lines, CAST(sum(l_quantity) AS DOUBLE) AS quantity,
  CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation cn ON cn.n_nationkey = c_nationkey
LEFT JOIN region cr ON cr.r_regionkey = cn.n_regionkey
LEFT JOIN supplier ON s_suppkey = l_suppkey
LEFT JOIN nation sn ON sn.n_nationkey = s_nationkey
LEFT JOIN region sr ON sr.r_regionkey = sn.n_regionkey
GROUP BY ALL
"""
