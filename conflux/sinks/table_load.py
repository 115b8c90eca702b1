"""Replace the content of a database table by a new load, all of it or nothing.

Rows first go into a staging table beside the target. Spark writes each task's rows in one database
transaction, but a task can run again after its commit: when an executor is lost before it reports, or when
a slow task is run twice. Every row therefore carries the number of its partition and of the task attempt
that wrote it, so a committed attempt is on record in the same transaction. Of each partition one attempt
is kept. Then a single transaction puts the staging table in the target's place. Until then readers see the
earlier rows, and a load that fails leaves them as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from conflux.errors import ConfigError, JobError
from conflux.options import url_vendor
from conflux.sinks.writers import jdbc_sink_options, materialise

PART, ATTEMPT = "load_part", "load_attempt"

#: Statements that put table {new} in the place of {table}, whose earlier rows become {old}; then without an
#: earlier table. Only databases where this is atomic are listed.
SWAPS = {
    "derby": (["RENAME TABLE {table} TO {old}", "RENAME TABLE {new} TO {name}"], ["RENAME TABLE {new} TO {name}"]),
    "postgresql": (
        ["ALTER TABLE {table} RENAME TO {old}", "ALTER TABLE {new} RENAME TO {name}"],
        ["ALTER TABLE {new} RENAME TO {name}"],
    ),
    "mysql": (["RENAME TABLE {table} TO {prefix}{old}, {new} TO {table}"], ["RENAME TABLE {new} TO {table}"]),
}


@contextmanager
def transaction(spark: SparkSession, options: dict) -> Iterator:
    """A JDBC statement of Spark's driver; what it ran is committed at the end, or undone after an error."""
    jvm = spark._jvm
    properties = jvm.java.util.Properties()
    for key in ("user", "password"):
        if options.get(key) is not None:
            properties.setProperty(key, options[key])
    # The driver class is asked itself, as DriverManager hides those that came with --jars.
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    connection = loader.loadClass(options["driver"]).newInstance().connect(options["url"], properties)
    try:
        connection.setAutoCommit(False)
        yield connection.createStatement()
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def with_attempt(df: DataFrame) -> DataFrame:
    """``df`` plus the partition and the task attempt that each row passes through."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for batch in batches:
            marks = [pa.repeat(pa.scalar(n, pa.int64()), batch.num_rows) for n in (task.partitionId(), task.taskAttemptId())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], [*batch.schema.names, PART, ATTEMPT])

    marks = [StructField(PART, LongType()), StructField(ATTEMPT, LongType())]
    return df.mapInArrow(marked, StructType([*df.schema.fields, *marks]))


class TableLoad:
    """One load into the table of a ``jdbc`` sink: ``add`` rows, then ``publish`` them."""

    def __init__(self, spark: SparkSession, sink: dict, connections=None):
        self.spark, self.sink = spark, sink
        self.options = jdbc_sink_options(sink, connections)
        vendor = url_vendor(self.options["url"])
        self.swap = SWAPS.get("mysql" if vendor == "mariadb" else vendor)
        if self.swap is None:
            raise ConfigError(f"tables of {vendor} can't be replaced in one step; known: {sorted(SWAPS)}")
        self.table = self.options["dbtable"]
        self.prefix, _, self.name = self.table.rpartition(".")
        self.prefix += "." if self.prefix else ""
        self.label = uuid.uuid4().hex[:12]
        self.staging = f"{self.prefix}load_{self.label}"

    def add(self, df: DataFrame) -> None:
        """Write rows into the staging table. ``df`` must give the same partitions when a task runs again."""
        with_attempt(df).write.format("jdbc").mode("append").options(**self.options | {"dbtable": self.staging}).save()

    def exists(self) -> bool:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.options["url"])
        try:
            with transaction(self.spark, self.options) as statement:
                statement.executeQuery(dialect.getTableExistsQuery(self.table)).close()
        except Exception:
            return False
        return True

    def publish(self, n_rows: int) -> None:
        """Put the added rows in the place of the table's; fail if they aren't ``n_rows``."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.options["url"])
        part, attempt = dialect.quoteIdentifier(PART), dialect.quoteIdentifier(ATTEMPT)
        replacing = self.exists()
        names = {"table": self.table, "prefix": self.prefix, "name": self.name, "new": self.staging, "old": f"old_{self.label}"}
        with transaction(self.spark, self.options) as statement:
            # The inner table lets MySQL delete from the table that it reads.
            statement.executeUpdate(
                f"DELETE FROM {self.staging} WHERE {attempt} NOT IN (SELECT kept_attempt FROM "
                f"(SELECT MIN({attempt}) AS kept_attempt FROM {self.staging} GROUP BY {part}) AS kept)"
            )
            found = statement.executeQuery(f"SELECT COUNT(*) FROM {self.staging}")
            found.next()
            if found.getLong(1) != n_rows:
                raise JobError(self.table, "load", f"{found.getLong(1)} of {n_rows} rows arrived; the table is unchanged")
            found.close()
            for column in (part, attempt):
                statement.executeUpdate(f"ALTER TABLE {self.staging} DROP COLUMN {column}")
            for step in self.swap[0 if replacing else 1]:
                statement.executeUpdate(step.format(**names))
        if replacing:
            self.drop(f"{self.prefix}old_{self.label}")

    def drop(self, table: str) -> None:
        with transaction(self.spark, self.options) as statement:
            statement.executeUpdate(f"DROP TABLE {table}")


def replace_table(df: DataFrame, sink: dict, connections=None) -> None:
    """Replace the table of a ``jdbc`` sink by the rows of ``df``; it may not exist yet."""
    rows = materialise(df)  # so that a repeated task writes the same rows
    load = TableLoad(df.sparkSession, sink, connections)
    try:
        load.add(rows)
        load.publish(rows.count())
    except BaseException:
        try:
            load.drop(load.staging)
        except Exception:
            pass  # it was never made; the first error tells why
        raise
