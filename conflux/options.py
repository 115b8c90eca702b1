"""Option presets for delimited text and named database connections.

Precedence when a source or sink is built: format defaults, then the named
preset, then the named connection, then explicit options, key by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflux.errors import ConfigError

# Delimiter of each delimited-text preset name.
DELIMITER_PRESETS = {
    "csv": {"delimiter": ","},
    "tsv": {"delimiter": "\t"},
    "pipe": {"delimiter": "|"},
    "colon": {"delimiter": ":"},
}

# Delimited text follows RFC 4180: a field holding the delimiter or a quote
# is enclosed in double quotes and an inner quote is doubled.
RFC4180_OPTIONS = {"quote": '"', "escape": '"'}

# Delimited text that reads back exactly as written: NULL is written as \N so
# that an empty string stays an empty string, spaces are kept, and quoted
# fields may span lines (which makes such files unsplittable, so it is opt-in).
LOSSLESS_CSV_OPTIONS = {
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}

# Writing text formats keeps timestamps to the microsecond.
TEXT_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Spelling of database vendors, as configured, to one canonical name.
VENDOR_ALIASES = {"postgresql": "postgres"}

# Vendor named by a JDBC URL prefix jdbc:NAME:, where it differs from NAME.
URL_VENDOR_ALIASES = {"postgresql": "postgres", "sqlserver": "mssql", "jtds:sybase": "sybase"}

# Default JDBC driver class per vendor.
VENDOR_DRIVERS = {
    "postgres": "org.postgresql.Driver",
    "mysql": "com.mysql.cj.jdbc.Driver",
    "mariadb": "com.mysql.cj.jdbc.Driver",
    "mssql": "com.microsoft.sqlserver.jdbc.SQLServerDriver",
    "oracle": "oracle.jdbc.OracleDriver",
    "derby": "org.apache.derby.jdbc.EmbeddedDriver",
}


def delimited_options(preset: str | None, options: dict | None, *, rfc4180: bool = True) -> dict:
    """Merge RFC 4180 quoting, a delimiter preset and explicit options, key by key."""
    merged: dict = dict(RFC4180_OPTIONS) if rfc4180 else {}
    if preset is not None:
        if preset not in DELIMITER_PRESETS:
            raise ConfigError(f"unknown delimiter preset {preset!r}; known: {sorted(DELIMITER_PRESETS)}")
        merged.update(DELIMITER_PRESETS[preset])
    explicit = dict(options or {})
    # Spark lets 'sep' win over 'delimiter'; an explicit 'sep' replaces the preset's delimiter.
    if "sep" in explicit:
        merged.pop("delimiter", None)
    merged.update(explicit)
    return merged


# ---------------------------------------------------------------- vendors


def _vendor_name(name: str | None) -> str | None:
    if name is None:
        return None
    v = name.strip().lower()
    return VENDOR_ALIASES.get(v, v)


def url_vendor(url: str | None) -> str | None:
    """Vendor named by a JDBC URL (``jdbc:NAME:...``), or None."""
    if url is None or not url.startswith("jdbc:"):
        return None
    rest = url[len("jdbc:"):]
    for prefix, vendor in URL_VENDOR_ALIASES.items():
        if rest.startswith(prefix + ":"):
            return vendor
    head = rest.split(":", 1)[0]
    return head or None


# Spark has no dialect for jdbc:mariadb: URLs; MariaDB is reached through jdbc:mysql: URLs.
UNSUPPORTED_URL_VENDORS = ("mariadb",)


def connection_usable(vendor: str | None, url: str | None) -> bool:
    """A connection is usable when its URL names the same vendor (MariaDB goes through MySQL URLs)."""
    if url is None:
        return False
    uv = url_vendor(url)
    if uv in UNSUPPORTED_URL_VENDORS:
        return False
    return uv == vendor or (vendor == "mariadb" and uv == "mysql")


def resolve_connection(connections, name: str) -> dict:
    """Look up a named connection and return JDBC options for it.

    ``connections`` is a dict of name to settings (``database_type``, ``url``,
    ``user_name``/``user``, ``password``, ``driver``, ``batch_size``) or a
    DataFrame shaped like that with a ``conn_name`` column. Names match
    exactly. A connection whose vendor contradicts its URL is refused.
    """
    if connections is None:
        raise ConfigError(f"connection {name!r} is named but no connections were given")
    if isinstance(connections, DataFrame):
        rows = connections.filter(F.col("conn_name") == F.lit(name)).limit(2).collect()
        if not rows:
            raise ConfigError(f"unknown connection {name!r}")
        settings = rows[0].asDict()
    else:
        if name not in connections:
            raise ConfigError(f"unknown connection {name!r}")
        settings = dict(connections[name])
    vendor = _vendor_name(settings.get("database_type"))
    url = settings.get("url")
    if not connection_usable(vendor, url):
        raise ConfigError(
            f"connection {name!r} is not usable: vendor {vendor!r} does not match its URL"
        )
    opts = {"url": url}
    user = settings.get("user_name", settings.get("user"))
    if user is not None:
        opts["user"] = user
    if settings.get("password") is not None:
        opts["password"] = settings["password"]
    driver = settings.get("driver") or VENDOR_DRIVERS.get(vendor)
    if driver:
        opts["driver"] = driver
    if settings.get("batch_size") is not None:
        opts["batchsize"] = str(int(settings["batch_size"]))
    return opts


# Column forms of the same rules, for resolving a whole connections table.


def vendor_col(database_type: Column) -> Column:
    """Column form: the configured vendor trimmed, lower-cased and with aliases resolved."""
    v = F.lower(F.trim(database_type))
    expr = v
    for alias, canonical in VENDOR_ALIASES.items():
        expr = F.when(v == F.lit(alias), F.lit(canonical)).otherwise(expr)
    return expr


def url_vendor_col(url: Column) -> Column:
    """Column form: the vendor named by a JDBC URL prefix, or NULL."""
    expr = F.when(url.startswith("jdbc:"), F.regexp_extract(url, r"^jdbc:([^:]*):", 1))
    expr = F.when(expr == F.lit(""), F.lit(None)).otherwise(expr)
    for prefix, vendor in URL_VENDOR_ALIASES.items():
        expr = F.when(url.startswith(f"jdbc:{prefix}:"), F.lit(vendor)).otherwise(expr)
    return expr


def default_driver_col(vendor: Column) -> Column:
    """Column form: the default JDBC driver class of a vendor, or NULL."""
    expr = F.lit(None).cast("string")
    for v, driver in VENDOR_DRIVERS.items():
        expr = F.when(vendor == F.lit(v), F.lit(driver)).otherwise(expr)
    return expr


def resolve_connections_table(connections: DataFrame) -> DataFrame:
    """One row per connection: canonical vendor, URL vendor, driver and whether it is usable.

    Passwords, users and URLs are not carried into the result.
    """
    vendor = vendor_col(F.col("database_type"))
    uv = url_vendor_col(F.col("url"))
    return connections.select(
        F.col("conn_name"),
        vendor.alias("vendor"),
        uv.alias("url_vendor"),
        F.coalesce(F.col("driver"), default_driver_col(vendor)).alias("driver"),
        (
            F.col("url").isNotNull()
            & ~F.coalesce(uv.isin(*UNSUPPORTED_URL_VENDORS), F.lit(False))
            & (
                F.coalesce(uv == vendor, F.lit(False))
                | ((vendor == F.lit("mariadb")) & F.coalesce(uv == F.lit("mysql"), F.lit(False)))
            )
        ).alias("usable"),
    )
