"""Which employee records belong to the same person, although their ids can't be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions.validation import email_ok, uuid_ok
from conflux.operators.components import components
from conflux.session import read_table
from conflux.sinks.writers import materialise

#: An employee id found with more different emails than this is a placeholder that strangers share.
EMAILS_PER_ID = 5


def identity_groups(records: DataFrame) -> DataFrame:
    """Number the persons behind ``records`` (``record_id, employee_id, email``): ``record_id, person_id, records``.

    Records are one person's if they share a valid employee id or email, in any case and directly or through
    other records. Placeholder ids connect nothing. A person's number is their smallest record id. Copies of a
    record count once.

    Ids and emails are linked with each other, not records with records: a person's many records, or the many
    records of a placeholder, come down to a few distinct pairs before anything is joined.
    """
    email = F.regexp_replace("email", r"^\s+|\s+$", "")
    keyed = materialise(
        records.select(
            "record_id",
            F.when(uuid_ok(F.col("employee_id")), F.concat(F.lit("id "), F.lower("employee_id"))).alias("id"),
            F.when(email_ok(email), F.concat(F.lit("to "), F.lower(email))).alias("email"),
        ).groupBy("record_id").agg(F.min("id").alias("id"), F.min("email").alias("email"))
    )
    pairs = materialise(keyed.where("id IS NOT NULL AND email IS NOT NULL").select("id", "email").distinct())
    shared = materialise(pairs.groupBy("id").count().where(F.col("count") > EMAILS_PER_ID).select("id"))
    persons = components(pairs.join(shared, "id", "left_anti").selectExpr("id AS a", "email AS b"))

    # A record without an email is found by its id, unless that is a placeholder.
    by_id = keyed.where("email IS NULL AND id IS NOT NULL").join(shared, "id", "left_anti")
    key = F.coalesce("email", "id")
    found = keyed.where("email IS NOT NULL").unionByName(by_id).select("record_id", key.alias("node"))
    found = found.join(persons, "node", "left").select("record_id", F.coalesce("component", "node").alias("person"))
    sizes = found.groupBy("person").agg(F.min("record_id").alias("person_id"), F.count("*").alias("records"))
    alone = keyed.where("email IS NULL AND id IS NULL").unionByName(
        keyed.where("email IS NULL AND id IS NOT NULL").join(shared, "id", "left_semi")
    )
    return found.join(sizes, "person").select("record_id", "person_id", "records").unionByName(
        alone.select("record_id", F.col("record_id").alias("person_id"), F.lit(1).cast("long").alias("records"))
    )


def employee_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every employee record."""
    return identity_groups(read_table(spark, tables_dir, "employee_raw"))
