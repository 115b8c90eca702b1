"""Connection resolution and vendor rules."""

import pytest

from conflux import ConfigError
from conflux.options import connection_usable, resolve_connection, url_vendor

# Made-up connections for the test; hosts and secrets are invented.
CONNECTIONS = {
    "pg": {"database_type": " PostgreSQL", "url": "jdbc:postgresql://h/db", "user_name": "u", "password": "made-up"},
    "maria_compat": {"database_type": "mariadb", "url": "jdbc:mysql://h/db"},
    "maria_native": {"database_type": "mariadb", "url": "jdbc:mariadb://h/db"},
    "wrong": {"database_type": "mysql", "url": "jdbc:postgresql://h/db"},
    "no_url": {"database_type": "postgres", "url": None},
}


def test_url_vendor_names():
    assert url_vendor("jdbc:sqlserver://h;databaseName=x") == "mssql"
    assert url_vendor("jdbc:jtds:sybase://h/x") == "sybase"
    assert url_vendor("jdbc:oracle:thin:@//h/x") == "oracle"
    assert url_vendor(None) is None and url_vendor("postgresql://h") is None


def test_usable_rules():
    assert connection_usable("mariadb", "jdbc:mysql://h/db")
    assert not connection_usable("mariadb", "jdbc:mariadb://h/db")
    assert not connection_usable("mysql", "jdbc:postgresql://h/db")
    assert not connection_usable("postgres", None)


def test_resolve_gives_options_and_default_driver():
    opts = resolve_connection(CONNECTIONS, "pg")
    assert opts == {"url": "jdbc:postgresql://h/db", "user": "u", "password": "made-up", "driver": "org.postgresql.Driver"}
    assert resolve_connection(CONNECTIONS, "maria_compat")["driver"] == "com.mysql.cj.jdbc.Driver"


@pytest.mark.parametrize("name", ["maria_native", "wrong", "no_url", "PG", "missing"])
def test_unusable_or_unknown_connections_are_refused(name):
    with pytest.raises(ConfigError) as err:
        resolve_connection(CONNECTIONS, name)
    assert "made-up" not in str(err.value)


def test_resolving_the_connections_table_keeps_secrets_out(spark, sf0001):
    from conflux.workloads.configured import sink_jdbc_connection

    out = sink_jdbc_connection(spark, sf0001)
    assert out.columns == ["conn_name", "vendor", "url_vendor", "driver", "usable"]
    secrets = {r.password for r in spark.read.parquet(f"{sf0001}/sink_connections.parquet").collect() if r.password}
    text = " ".join(str(v) for r in out.collect() for v in r)
    assert not any(s in text for s in secrets)


def test_read_errors_hide_the_password_of_a_named_connection(spark):
    from conflux.sources import read_source

    # Made-up connection whose driver class repeats the password, so that the error would show it.
    connections = {"db": {"database_type": "postgresql", "url": "jdbc:postgresql://h/db", "password": "hushhush",
                          "driver": "no.such.hushhush"}}
    with pytest.raises(ConfigError) as err:
        read_source(spark, {"type": "jdbc", "connection": "db", "table": "t"}, connections=connections)
    assert "no.such." in str(err.value) and "hushhush" not in str(err.value)
