"""Write a job result to its sinks.

Sink config keys:

``type``
    A Spark format (``csv``, ``json``, ``parquet``, ``orc``, ``jdbc``, ...) or
    ``hive`` / ``catalog`` for a catalog table.
``name``
    Label used in errors and audit rows; defaults to ``sink_<n>``.
``options``
    Writer options, passed through; ``path`` is one of them.
``mode``
    Save mode. The default fails when the target exists; ``mode`` inside
    ``options`` has no effect, only this key does.
``default_option_template`` / ``preset``
    Delimiter preset for ``csv``.
``partition_by``
    Columns to write one folder per value of.
``bucket_by``, ``num_buckets``, ``sort_by``
    Hash-bucket a catalog table so later joins and groupings on the key need
    no exchange. Needs a catalog table (``database`` / ``table``).
``database``, ``table``
    Catalog table name; with ``options.path`` the table is stored there.
``connection``, ``database_type``
    Named database connection for ``jdbc``; its vendor must match its URL.
``mode: replace``
    For ``jdbc``: put the result in the place of the table's rows, all at once
    (see :mod:`conflux.sinks.table_load`).
``read_by``
    A number, date or time column of a database table; what was written is
    read back in as many ranges of it as ``parallelism`` says (default 8).
``batch_size``, ``parallelism``
    Rows per database batch, and the number of tasks writing (a round-robin
    repartition; Spark's ``numPartitions`` option still caps connections).

Several sinks get the same rows: the result is materialised once into the
shared checkpoint folder before the first write, so a lost executor or a
non-deterministic column (a generated id) cannot make the copies disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conflux.errors import ConfigError, JobError, scrub
from conflux.options import (
    TEXT_TIMESTAMP_OPTIONS,
    _vendor_name,
    delimited_options,
    resolve_connection,
    url_vendor,
)

DEFAULT_MODE = "errorifexists"
CATALOG_TYPES = ("hive", "catalog", "table")


def normalise_sinks(sinks) -> list:
    """A sink dict or a list of them, as a list of dicts with names."""
    if isinstance(sinks, dict):
        sinks = [sinks]
    if not isinstance(sinks, (list, tuple)) or not sinks:
        raise ConfigError("sink must be a dict or a non-empty list of dicts")
    out = []
    for i, sink in enumerate(sinks, start=1):
        if not isinstance(sink, dict):
            raise ConfigError("every sink must be a dict")
        if sink.get("type") is None:
            raise ConfigError("every sink needs a type")
        out.append({**sink, "name": sink.get("name") or f"sink_{i}"})
    return out


def _secrets(sink: dict, extra=()) -> list:
    opts = sink.get("options") or {}
    found = [v for k, v in {**sink, **opts}.items() if k == "password" and v]
    return found + [s for s in extra if s]


def _table_name(sink: dict) -> str:
    options = sink.get("options") or {}
    table = sink.get("table", options.get("table"))
    database = sink.get("database", options.get("database"))
    if table is None:
        raise ConfigError(f"sink {sink.get('name')!r} needs a table name")
    return f"{database}.{table}" if database else table


def jdbc_sink_options(sink: dict, connections=None) -> dict:
    """Options for a JDBC sink: connection, then flat keys, then explicit options."""
    options: dict = {}
    if sink.get("connection") is not None:
        options.update(resolve_connection(connections, sink["connection"]))
        declared = _vendor_name(sink.get("database_type"))
        if declared is not None and declared != _vendor_name(url_vendor(options["url"])) and not (
            declared == "mariadb" and url_vendor(options["url"]) == "mysql"
        ):
            raise ConfigError(
                f"sink {sink.get('name')!r}: database_type {declared!r} contradicts connection {sink['connection']!r}"
            )
    for flat, key in (("url", "url"), ("table", "dbtable"), ("user", "user"), ("password", "password")):
        if sink.get(flat) is not None:
            options[key] = sink[flat]
    if sink.get("batch_size") is not None:
        options["batchsize"] = str(int(sink["batch_size"]))
    options.update(sink.get("options") or {})
    options.pop("mode", None)
    return options


def _writer(df: DataFrame, sink: dict, connections=None):
    kind = sink["type"]
    options = dict(sink.get("options") or {})
    options.pop("mode", None)  # only the sink-level mode counts
    if kind == "csv":
        preset = sink.get("default_option_template", sink.get("preset"))
        options = delimited_options(preset, options, rfc4180=sink.get("rfc4180", True))
        options.setdefault("header", "true")
    if kind in ("csv", "json"):
        options.setdefault("timestampNTZFormat", TEXT_TIMESTAMP_OPTIONS["timestampNTZFormat"])
        options.setdefault("timestampFormat", TEXT_TIMESTAMP_OPTIONS["timestampFormat"])
    if kind == "jdbc":
        options = jdbc_sink_options(sink, connections)
    if sink.get("parallelism"):
        # Spread the write over this many tasks (a database sink's concurrent connections).
        df = df.repartition(int(sink["parallelism"]))
    fmt = "parquet" if kind in CATALOG_TYPES else kind
    if kind in CATALOG_TYPES and sink.get("format"):
        fmt = sink["format"]
    writer = df.write.format(fmt).mode(sink.get("mode", DEFAULT_MODE))
    if sink.get("partition_by"):
        cols = sink["partition_by"]
        writer = writer.partitionBy(*([cols] if isinstance(cols, str) else cols))
    if sink.get("bucket_by"):
        cols = sink["bucket_by"]
        cols = [cols] if isinstance(cols, str) else list(cols)
        writer = writer.bucketBy(int(sink.get("num_buckets", 16)), cols[0], *cols[1:])
        if sink.get("sort_by"):
            s = sink["sort_by"]
            s = [s] if isinstance(s, str) else list(s)
            writer = writer.sortBy(s[0], *s[1:])
    return writer.options(**options), options


def write_sink(df: DataFrame, sink: dict, *, connections=None) -> None:
    """Write ``df`` to one sink; the save mode defaults to failing if the target exists."""
    kind = sink["type"]
    if kind == "jdbc" and sink.get("mode") == "replace":
        from conflux.sinks.table_load import replace_table

        return replace_table(df, sink, connections)
    writer, options = _writer(df, sink, connections)
    if kind in CATALOG_TYPES or sink.get("bucket_by"):
        name = _table_name(sink)
        database = name.split(".")[0] if "." in name else None
        if database:
            df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        writer.saveAsTable(name)
    else:
        writer.save()


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return the stored copy.

    The copy is a Parquet table (columnar and compressed) under
    ``spark.checkpoint.dir``; a frame with a type Parquet cannot store is
    checkpointed instead.
    """
    from conflux.session import checkpoint_root, scratch_path

    spark = df.sparkSession
    checkpoint_root(spark)
    path = scratch_path(spark, "fanout")
    try:
        df.write.parquet(path)
    except Exception as exc:
        if "UNSUPPORTED_DATA_TYPE" not in str(exc) and "INVALID_COLUMN_NAME" not in str(exc):
            raise
        return df.checkpoint(eager=True)
    return spark.read.schema(df.schema).parquet(path)


def write_sinks(df: DataFrame, sinks, *, job: str = "job", connections=None, materialise_fanout: bool = True) -> list:
    """Write ``df`` to every sink in order and return the names written.

    With more than one sink the result is computed once. A failure stops the
    run; the error names the sinks already written.
    """
    sinks = normalise_sinks(sinks)
    # Resolve every connection before the first write, so a bad one writes nothing.
    for sink in sinks:
        if sink["type"] == "jdbc":
            try:
                jdbc_sink_options(sink, connections)
            except ConfigError as exc:
                raise JobError(job, "load", scrub(str(exc), _secrets(sink))) from None
    if len(sinks) > 1 and materialise_fanout:
        df = materialise(df)
    written: list = []
    for sink in sinks:
        try:
            write_sink(df, sink, connections=connections)
        except Exception as exc:
            secrets = _secrets(sink)
            if sink.get("connection") and connections is not None:
                try:
                    secrets.append(resolve_connection(connections, sink["connection"]).get("password"))
                except ConfigError:
                    pass
            reason = scrub(f"sink {sink['name']!r} failed: {type(exc).__name__}: {exc}", secrets)
            raise JobError(job, "load", reason, written) from None
        written.append(sink["name"])
    return written


def range_options(spark: SparkSession, options: dict, column: str, partitions: int) -> dict:
    """JDBC options that read a table in ranges of ``column``, from its least to its greatest value."""
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(options["url"])
    name = dialect.quoteIdentifier(column)
    query = {k: v for k, v in options.items() if k != "dbtable"} | {
        "query": f"SELECT MIN({name}) AS low, MAX({name}) AS high FROM {options['dbtable']}"
    }
    low, high = spark.read.format("jdbc").options(**query).load().first()
    if low is None:
        return options
    return options | {"partitionColumn": column, "lowerBound": str(low), "upperBound": str(high), "numPartitions": str(partitions)}


def read_back(spark: SparkSession, sink: dict, *, schema=None, connections=None) -> DataFrame:
    """Read what a sink wrote, with the same format and options."""
    kind = sink["type"]
    if kind in CATALOG_TYPES or sink.get("bucket_by"):
        return spark.table(_table_name(sink))
    options = dict(sink.get("options") or {})
    options.pop("mode", None)
    if kind == "csv":
        preset = sink.get("default_option_template", sink.get("preset"))
        options = delimited_options(preset, options, rfc4180=sink.get("rfc4180", True))
        options.setdefault("header", "true")
    if kind in ("csv", "json"):
        options.setdefault("timestampNTZFormat", TEXT_TIMESTAMP_OPTIONS["timestampNTZFormat"])
        options.setdefault("timestampFormat", TEXT_TIMESTAMP_OPTIONS["timestampFormat"])
    if kind == "jdbc":
        options = jdbc_sink_options(sink, connections)
        options.setdefault("preferTimestampNTZ", "true")
        for k in ("batchsize", "truncate", "createTableColumnTypes", "createTableOptions", "isolationLevel"):
            options.pop(k, None)
        if sink.get("read_by"):
            options = range_options(spark, options, sink["read_by"], int(sink.get("parallelism") or 8))
    reader = spark.read.format(kind)
    if schema is not None:
        reader = reader.schema(schema)
    path = options.pop("path", None)
    reader = reader.options(**options)
    return reader.load(path) if path is not None else reader.load()
