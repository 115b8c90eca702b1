"""Revenue per market segment from customers with a positive balance.

The job reads ``customer`` (delimited text with a header) and ``orders``
(Parquet) as two named sources and runs three named SQL steps:

* ``solvent``: customers with ``c_acctbal > 0`` (NULL balances drop out);
* ``spend``: their orders, each price rounded to cents as ``DECIMAL(18,2)``;
* ``segment_revenue``: buyers, orders and exact revenue per segment.

Only the columns the steps use are read, and the balance filter reaches the
customer scan. The join shuffles both sides on the customer key (or
broadcasts customers when Spark's size estimate allows); the aggregate is
partial before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conflux.plans.jobs import run_job
from conflux.session import scratch_path, table_path
from conflux.sinks.writers import read_back

CUSTOMER_SCHEMA = "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"

SOLVENT_SQL = "SELECT c_custkey, c_mktsegment FROM customer WHERE c_acctbal > 0"
SPEND_SQL = (
    "SELECT c_custkey, c_mktsegment, CAST(o_totalprice AS DECIMAL(18,2)) AS price "
    "FROM solvent JOIN orders ON o_custkey = c_custkey"
)
SEGMENT_REVENUE_SQL = (
    "SELECT c_mktsegment, count(DISTINCT c_custkey) AS customers, count(*) AS n_orders, "
    "CAST(sum(price) AS DOUBLE) AS revenue FROM spend GROUP BY c_mktsegment"
)

# The same result in one statement, over tables named customer and orders.
REVENUE_BY_SEGMENT_SQL = f"""
WITH solvent AS ({SOLVENT_SQL}),
spend AS ({SPEND_SQL})
{SEGMENT_REVENUE_SQL}
"""

REVENUE_STEPS = [
    {"name": "solvent", "sql": SOLVENT_SQL},
    {"name": "spend", "sql": SPEND_SQL},
    {"name": "segment_revenue", "sql": SEGMENT_REVENUE_SQL},
]


def revenue_by_segment_job(customer_path: str, orders_path: str, sink: dict, *, customer_preset: str = "pipe") -> dict:
    """Job config: delimited customers plus Parquet orders, three steps, one sink."""
    return {
        "source": [
            {
                "name": "customer",
                "type": "csv",
                "default_option_template": customer_preset,
                "schema": CUSTOMER_SCHEMA,
                "options": {"path": customer_path, "header": "true"},
            },
            {"name": "orders", "type": "parquet", "options": {"path": orders_path}},
        ],
        "transformations": list(REVENUE_STEPS),
        "sink": sink,
    }


def run_revenue_by_segment(spark: SparkSession, customer_path: str, orders_path: str, out_path: str, *, audit: dict | None = None, name: str = "revenue_by_segment"):
    """Run the job with a JSON sink at ``out_path``; return the rows read back and the run."""
    sink = {"name": "json_out", "type": "json", "options": {"path": out_path}}
    job = revenue_by_segment_job(customer_path, orders_path, sink)
    run = run_job(spark, job, name, audit=audit)
    back = read_back(spark, sink, schema="c_mktsegment string, customers bigint, n_orders bigint, revenue double")
    return back, run


def revenue_by_segment_from_tables(spark: SparkSession, customer_path: str, tables_dir: str) -> DataFrame:
    """The job over a staged customer file and the orders table of ``tables_dir``."""
    out = scratch_path(spark, "revenue")
    back, _ = run_revenue_by_segment(spark, customer_path, table_path(tables_dir, "orders"), out)
    return back


def profile_revenue_job(spark: SparkSession, customer_path: str, tables_dir: str) -> DataFrame:
    """Row count and output columns of every step of the job, planned but not written."""
    from conflux.operators.profile import profile
    from conflux.plans.jobs import build_job

    job = revenue_by_segment_job(customer_path, table_path(tables_dir, "orders"), {"type": "noop"})
    built = build_job(spark, job, "revenue_by_segment")
    return profile(built.steps)


def audit_revenue_job(spark: SparkSession, customer_path: str, tables_dir: str, audit_path: str | None = None) -> DataFrame:
    """Run the job as segment_revenue_job with an audit table; return the rows this run appended."""
    audit = {"name": "audit", "type": "parquet", "options": {"path": audit_path or scratch_path(spark, "audit")}}
    out = scratch_path(spark, "revenue")
    _, run = run_revenue_by_segment(spark, customer_path, table_path(tables_dir, "orders"), out, audit=audit, name="segment_revenue_job")
    return run.audit


def revenue_chain_config(customer_path: str, orders_path: str, spend_path: str, out_path: str) -> dict:
    """The job split in two: ``spend`` writes the priced orders, ``segment_revenue`` reads and groups them."""
    first = revenue_by_segment_job(customer_path, orders_path, {"name": "spend", "type": "parquet", "options": {"path": spend_path}})
    first["transformations"] = list(REVENUE_STEPS[:2])
    return {
        "etl_dags": {"jobs_order": ["spend", "segment_revenue"]},
        "etl_config": {
            "spend": first,
            "segment_revenue": {
                "source": {"name": "spend", "type": "parquet", "options": {"path": spend_path}},
                "transformations": [REVENUE_STEPS[2]],
                "sink": {"name": "json_out", "type": "json", "options": {"path": out_path}},
            },
        },
    }


def run_revenue_chain(spark: SparkSession, customer_path: str, tables_dir: str) -> DataFrame:
    """Run both jobs in order in one session; return the final result read back."""
    from conflux.plans.jobs import run_jobs

    config = revenue_chain_config(
        customer_path, table_path(tables_dir, "orders"), scratch_path(spark, "spend"), scratch_path(spark, "revenue")
    )
    run_jobs(spark, config)
    sink = config["etl_config"]["segment_revenue"]["sink"]
    return read_back(spark, sink, schema="c_mktsegment string, customers bigint, n_orders bigint, revenue double")


def quarantine_customers(spark: SparkSession, customer_path: str, rejects_path: str, out_path: str):
    """Load delimited customers with their schema; lines that do not fit go to a reject sink.

    Returns the loaded rows and the rejected raw lines, both read back.
    """
    rejects = {"name": "rejects", "type": "json", "options": {"path": rejects_path}}
    sink = {"name": "customers", "type": "parquet", "options": {"path": out_path}}
    job = {
        "source": {"name": "customer", "type": "csv", "preset": "pipe", "schema": CUSTOMER_SCHEMA,
                   "options": {"path": customer_path, "header": "true"}, "rejects": rejects},
        "sink": sink,
    }
    run_job(spark, job, "customer_quarantine")
    return read_back(spark, sink), read_back(spark, rejects, schema="line string")
