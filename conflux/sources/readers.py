"""Read a job source, described by a dict, into a lazy DataFrame.

Source config keys (all optional except ``type``):

``type``
    A Spark format (``csv``, ``json``, ``parquet``, ``orc``, ``text``, ``jdbc``,
    or any installed data source), or ``spark_sql`` (a query on the session
    catalog), ``hive`` / ``catalog`` (a catalog table) or ``hdfs`` (a path URI
    read with ``format``).
``options``
    Reader options, passed through. ``path`` is one of them. Missing means none.
``default_option_template`` / ``preset``
    Delimiter preset for ``csv``: ``csv``, ``tsv``, ``pipe`` or ``colon``.
``schema``
    DDL string or ``StructType``; skips inference.
``sql``
    A query. For ``spark_sql`` it runs on the catalog; for ``jdbc`` it runs in
    the database; for a file source it runs over the file, visible under
    ``name`` (default ``df``).
``name``
    The view name the source is registered under in a multi-source job.
``path``, ``url``, ``table``, ``user``, ``password``
    The flat spelling: a csv source given a flat ``path`` reads with a header
    and inferred types; a flat jdbc source names its table directly.
``files`` (type ``delivered_files``)
    A manifest of delimited files with per-file ``preset`` and ``header``.
``drop_header_repeats``
    For csv with a header: also drop later lines that repeat the header.
``infer``
    ``basic`` for csv: read text, then type columns as bigint, double, date,
    boolean or text in one aggregate pass.
``every_line``
    For csv and json: one row per non-empty line. Spark's own readers drop
    lines of white space and split a JSON array into rows. Fields are text;
    csv takes the options ``path``, ``delimiter`` and ``header`` only.
``allow_missing``
    With a schema: a path glob that matches nothing gives an empty table.
``column_case``
    ``lower`` or ``upper``: rename columns, for databases that upper-case
    unquoted identifiers.
``frame`` (type)
    ``{"type": "frame", "frame": df}``: use an existing DataFrame as the source.
``rejects`` (csv and json, with ``schema``)
    A sink for rows that do not fit the schema; see :func:`split_rejects`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conflux.errors import ConfigError, scrub
from conflux.options import TEXT_TIMESTAMP_OPTIONS, delimited_options, resolve_connection

SECRET_KEYS = ("password",)

# Source types served by something other than spark.read.format(type).
CATALOG_TYPES = ("hive", "catalog", "table")


def source_secrets(source: dict, connections=None) -> list:
    """Secret values of a source config and of the connection it names, to keep out of messages."""
    found = [*source.items(), *(source.get("options") or {}).items()]
    if source.get("connection") is not None and connections is not None:
        try:
            found += resolve_connection(connections, source["connection"]).items()
        except ConfigError:
            pass  # an unusable connection was refused before its password was used
    return [v for k, v in found if k in SECRET_KEYS and v]


def _schema(reader, source: dict):
    schema = source.get("schema")
    return reader.schema(schema) if schema is not None else reader


def _read_file_like(spark: SparkSession, source: dict, fmt: str, options: dict) -> DataFrame:
    path = options.pop("path", None)
    reader = _schema(spark.read.format(fmt), source).options(**options)
    if path is None:
        return reader.load()
    try:
        return reader.load(path)
    except Exception as exc:
        # A landing-zone glob that matches no file yet is an empty source, given a schema.
        if source.get("allow_missing") and source.get("schema") is not None and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], source["schema"])
        raise


def _text_lines(spark: SparkSession, source: dict, path) -> DataFrame:
    return _read_file_like(
        spark, {"schema": "value string", "allow_missing": source.get("allow_missing")}, "text", {"path": path, "lineSep": "\n"}
    )


def _read_csv_lines(spark: SparkSession, source: dict, options: dict) -> DataFrame:
    """Delimited text, one row per non-empty line, with the names of the schema or of the header."""
    from pyspark.sql.types import StructType

    from conflux.sources.delimited import split_text_lines, without_first_lines

    other = set(options) - {"path", "delimiter", "sep", "header", "quote", "escape"}
    if other:
        raise ConfigError(f"every_line does not go with the csv options {sorted(other)}")
    header = str(options.get("header", "false")).lower() == "true"
    schema = source.get("schema")
    if schema is not None:
        names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    elif header:
        names = _read_file_like(spark, source, "csv", dict(options)).columns
    else:
        raise ConfigError("every_line needs a schema or a header line")
    lines = _text_lines(spark, source, options["path"])
    delimiter = options.get("sep", options.get("delimiter", ","))
    return split_text_lines(without_first_lines(lines) if header else lines, delimiter, names)


def _read_csv(spark: SparkSession, source: dict) -> DataFrame:
    options = dict(source.get("options") or {})
    flat_path = source.get("path")
    if flat_path is not None and "path" not in options:
        # Flat spelling: header line and inferred types.
        options.setdefault("header", "true")
        if source.get("schema") is None:
            options.setdefault("inferSchema", "true")
        options["path"] = flat_path
    preset = source.get("default_option_template", source.get("preset"))
    merged = delimited_options(preset, options, rfc4180=source.get("rfc4180", True))
    if source.get("every_line"):
        return _read_csv_lines(spark, source, merged)
    merged.setdefault("timestampNTZFormat", TEXT_TIMESTAMP_OPTIONS["timestampNTZFormat"])
    return _read_file_like(spark, source, "csv", merged)


def _read_json(spark: SparkSession, source: dict) -> DataFrame:
    options = dict(source.get("options") or {})
    if source.get("path") is not None:
        options.setdefault("path", source["path"])
    if source.get("every_line"):
        from conflux.sources.json_lines import read_json_lines

        return read_json_lines(_text_lines(spark, source, options["path"]))
    options.setdefault("timestampNTZFormat", TEXT_TIMESTAMP_OPTIONS["timestampNTZFormat"])
    return _read_file_like(spark, source, "json", options)


def _jdbc_options(source: dict, connections=None) -> dict:
    options = {}
    if source.get("connection") is not None:
        options.update(resolve_connection(connections, source["connection"]))
    for flat, key in (("url", "url"), ("table", "dbtable"), ("user", "user"), ("password", "password")):
        if source.get(flat) is not None:
            options[key] = source[flat]
    options.update(source.get("options") or {})
    for k in ("database", "table"):
        options.pop(k, None)
    if source.get("sql") is not None:
        if "partitionColumn" in options:
            # 'query' cannot be combined with partitioning; a subquery in dbtable can.
            options["dbtable"] = f"({source['sql']}) conflux_q"
        else:
            options["query"] = source["sql"]
            options.pop("dbtable", None)
    return options


def _read_jdbc(spark: SparkSession, source: dict, connections=None) -> DataFrame:
    options = _jdbc_options(source, connections)
    options.setdefault("preferTimestampNTZ", "true")
    return _schema(spark.read.format("jdbc"), source).options(**options).load()


def _sql_in_database(spark: SparkSession, sql: str, database: str | None) -> DataFrame:
    """Analyse ``sql`` with ``database`` as the current database, then restore it."""
    if database is None:
        return spark.sql(sql)
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def _read_catalog(spark: SparkSession, source: dict) -> DataFrame:
    if source.get("sql") is not None:
        options = source.get("options") or {}
        return _sql_in_database(spark, source["sql"], options.get("database", source.get("database")))
    options = source.get("options") or {}
    table = options.get("table", source.get("table"))
    database = options.get("database", source.get("database"))
    if table is None:
        raise ConfigError("a catalog source needs a table")
    return spark.table(f"{database}.{table}" if database else table)


def _read_one(spark: SparkSession, source: dict, connections=None) -> DataFrame:
    if not isinstance(source, dict):
        raise ConfigError("a source must be a dict")
    kind = source.get("type")
    if kind is None:
        raise ConfigError("a source needs a type")
    kind = str(kind)
    if kind == "frame":
        # A DataFrame given directly, for example rows already read and checked.
        return _apply_source_sql(spark, source["frame"], source)
    if kind == "spark_sql":
        if source.get("sql") is None:
            raise ConfigError("a spark_sql source needs sql")
        options = source.get("options") or {}
        return _sql_in_database(spark, source["sql"], options.get("database", source.get("database")))
    if kind == "delivered_files":
        from conflux.sources.files import read_delivered_files

        df = read_delivered_files(
            spark, source["files"], schema=source.get("schema"), options=source.get("options"),
            tag_preset=source.get("tag_preset", False), every_line=source.get("every_line", False),
        )
        return _apply_source_sql(spark, df, source)
    if kind in CATALOG_TYPES:
        return _read_catalog(spark, source)
    if kind == "jdbc":
        return _read_jdbc(spark, source, connections)
    if kind == "csv":
        df = _read_csv(spark, source)
    elif kind == "json":
        df = _read_json(spark, source)
    elif kind == "hdfs":
        fmt = source.get("format")
        if fmt is None:
            raise ConfigError("an hdfs source needs a format, such as csv or parquet")
        df = read_source(spark, {**source, "type": fmt})
        return df
    else:
        options = dict(source.get("options") or {})
        if source.get("path") is not None:
            options.setdefault("path", source["path"])
        df = _read_file_like(spark, source, kind, options)
    if kind == "csv" and source.get("drop_header_repeats"):
        df = _drop_header_repeats(df)
    if kind == "csv" and source.get("infer") == "basic":
        from conflux.sources.infer import infer_types

        df = infer_types(df)
    return _apply_source_sql(spark, df, source)


def _apply_source_sql(spark: SparkSession, df: DataFrame, source: dict) -> DataFrame:
    """A file source's own query, run over the file visible under the source's name."""
    if source.get("sql") is None:
        return df
    from conflux.operators.steps import ViewScope

    scope = ViewScope(spark)
    try:
        scope.register(source.get("name", "df"), df)
        return spark.sql(source["sql"])
    finally:
        scope.close()


def _drop_header_repeats(df: DataFrame) -> DataFrame:
    """Drop rows that repeat the header line: text columns equal their names, typed ones NULL."""
    from pyspark.sql import functions as F

    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cond = cond & (F.coalesce(c == F.lit(f.name), F.lit(False)) if f.dataType.simpleString() == "string" else c.isNull())
    return df.filter(~cond)


def _finish(df: DataFrame, source: dict) -> DataFrame:
    case = source.get("column_case")
    if case == "lower":
        df = df.toDF(*[c.lower() for c in df.columns])
    elif case == "upper":
        df = df.toDF(*[c.upper() for c in df.columns])
    return df


def read_source(spark: SparkSession, source: dict, *, job: str | None = None, connections=None) -> DataFrame:
    """Read one source. Failures name the job and the source, never its options."""
    try:
        return _finish(_read_one(spark, source, connections), source)
    except ConfigError:
        raise
    except Exception as exc:  # the reader's own error, with secrets removed
        label = source.get("name") or source.get("type") if isinstance(source, dict) else None
        reason = scrub(f"cannot read source {label!r}: {type(exc).__name__}: {exc}", source_secrets(source, connections))
        if job is not None:
            from conflux.errors import JobError

            raise JobError(job, "extract", reason) from None
        raise ConfigError(reason) from None


def read_sources(spark: SparkSession, sources, *, job: str | None = None, connections=None) -> dict:
    """Read one source or a list of named sources into ``{name: DataFrame}``.

    A single source is named by its ``name`` or ``df``. In a list each source
    needs a unique name; the first is also visible as ``df``.
    """
    if isinstance(sources, dict):
        name = sources.get("name", "df")
        df = read_source(spark, sources, job=job, connections=connections)
        return {name: df} if name == "df" else {name: df, "df": df}
    if not isinstance(sources, (list, tuple)) or not sources:
        raise ConfigError("source must be a dict or a non-empty list of dicts")
    names = [s.get("name") if isinstance(s, dict) else None for s in sources]
    if any(n is None for n in names):
        raise ConfigError("every source of a multi-source job needs a name")
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ConfigError(f"duplicate source names: {dup}")
    frames: dict = {}
    for name, source in zip(names, sources):
        frames[name] = read_source(spark, source, job=job, connections=connections)
    frames.setdefault("df", frames[names[0]])
    return frames


CORRUPT_COLUMN = "_corrupt_record"


def read_with_rejects(spark: SparkSession, source: dict, *, job: str | None = None):
    """Read a csv or json source with its schema, keeping malformed rows apart.

    Returns ``(loaded, rejects)``: rows that fit the schema, and one row per
    malformed line with its raw text in ``line``. The parsed frame is
    persisted (memory, then disk) before it is split, since Spark decides
    which rows are malformed from the columns a query reads.
    """
    from pyspark import StorageLevel
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType, StructField, StructType

    if source.get("type") not in ("csv", "json") or source.get("schema") is None:
        raise ConfigError("rejects need a csv or json source with a schema")
    schema = source["schema"]
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)])
    options = {**(source.get("options") or {}), "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    parsed = read_source(spark, {**source, "schema": with_corrupt, "options": options, "rejects": None, "sql": None}, job=job)
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    loaded = parsed.filter(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    rejects = parsed.filter(F.col(CORRUPT_COLUMN).isNotNull()).select(F.col(CORRUPT_COLUMN).alias("line"))
    return loaded, rejects, parsed
