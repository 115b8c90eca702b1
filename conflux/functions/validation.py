"""Typed record contracts, checked as column expressions.

A :class:`Contract` lists fields with a kind (text, email, date, double,
boolean, enum, uuid) and whether a value is required. :func:`check` adds,
in one projection with no Python UDF and no exchange:

* ``errors``: ``array<struct<field, code>>``, in field order, at most one per
  field. Codes: ``missing`` (NULL in a required field), ``type`` (present
  but not coercible), ``email``, ``enum``, ``uuid``.
* ``valid``: no errors.
* the typed value of every field under its own name, NULL on rejected rows.

Rules: NULL is missing and an empty string is present. Dates are exactly
``yyyy-MM-dd`` and must exist. Doubles are an optionally signed decimal with
an optional exponent, or NaN / Infinity in any case, after trimming spaces.
Booleans are true/t/yes/y/1 or false/f/no/n/0 in any case, after trimming.
Enums and emails are matched as given, without trimming. A missing UUID is
filled with a repeatable id formatted from the ``md5`` of a key column (or a
fresh random UUID when the field names no key); a malformed one is an
error, not replaced.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflux.functions.once import with_column_once

# Whole-text email syntax (ASCII local part and dotted domain, letters-only top level).
EMAIL_PATTERN = r"^[A-Za-z0-9_%+-]+([.][A-Za-z0-9_%+-]+)*@([A-Za-z0-9-]+[.])+[A-Za-z]{2,}\z"
# Whole-text UUID syntax, hex digits of any case in 8-4-4-4-12 groups.
UUID_PATTERN = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"
# ISO calendar date text.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Optionally signed decimal number with an optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Not-a-number and infinities, any case.
SPECIAL_DOUBLE_PATTERN = r"^(?i)(nan|[+-]?infinity)\z"
# Words read as true and as false, compared lower-cased after trimming.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# The employee departments, fixed by the record model.
DEPARTMENTS = ("HR", "SALES", "IT", "ENGINEERING")

KINDS = ("text", "email", "date", "double", "boolean", "enum", "uuid")


@dataclass(frozen=True)
class Field:
    """One contract field: its name, kind, whether a value is required, enum values and default key."""
    name: str
    kind: str = "text"
    required: bool = True
    values: tuple = ()
    default_key: str | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown field kind {self.kind!r}; known: {KINDS}")


@dataclass(frozen=True)
class Contract:
    """A named, ordered list of fields that every valid record must satisfy."""
    name: str
    fields: tuple = field(default_factory=tuple)

    @property
    def field_names(self) -> list:
        return [f.name for f in self.fields]


EMPLOYEE = Contract(
    "employee",
    (
        Field("employee_id", "uuid", required=False, default_key="record_id"),
        Field("name", "text"),
        Field("email", "email"),
        Field("date_of_birth", "date"),
        Field("salary", "double"),
        Field("department", "enum", values=DEPARTMENTS),
        Field("elected_benefits", "boolean"),
    ),
)

# ------------------------------------------------------------ per-kind parsing


def parse_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text forming a real date, else NULL."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_double(c: Column) -> Column:
    """Trimmed decimal, exponent, NaN or Infinity text as a double, else NULL."""
    t = F.trim(c)
    ok = t.rlike(DECIMAL_NUMBER_PATTERN) | t.rlike(SPECIAL_DOUBLE_PATTERN)
    return F.when(ok, t.try_cast("double"))


def parse_boolean(c: Column) -> Column:
    """Trimmed true/t/yes/y/1 or false/f/no/n/0 in any case, else NULL."""
    t = F.lower(F.trim(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def email_ok(c: Column) -> Column:
    """NULL for NULL, else whether the whole text is an email address."""
    return c.rlike(EMAIL_PATTERN)


def uuid_ok(c: Column) -> Column:
    """NULL for NULL, else whether the whole text is a UUID in any hex case."""
    return c.rlike(UUID_PATTERN)


def enum_ok(c: Column, values) -> Column:
    """NULL for NULL, else whether the text is exactly one of ``values``."""
    return c.isin(*values)


def key_uuid(key: Column) -> Column:
    """Repeatable UUID text: the md5 hex digest of the key's decimal text, split 8-4-4-4-12."""
    return F.regexp_replace(
        F.md5(key.cast("string")), r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"
    )


def _typed(f: Field, c: Column) -> Column:
    """The field's typed value (before the valid-row check); NULL when it does not coerce."""
    if f.kind == "date":
        typed = parse_date(c)
    elif f.kind == "double":
        typed = parse_double(c)
    elif f.kind == "boolean":
        typed = parse_boolean(c)
    else:
        typed = c
    if not f.required and f.kind == "uuid":
        # A repeatable id from the key column when there is one, else a fresh random one.
        default = key_uuid(F.col(f.default_key)) if f.default_key is not None else F.uuid()
        typed = F.when(c.isNull(), default).otherwise(typed)
    return typed


def _bad(f: Field, c: Column, typed: Column):
    """(condition that a present value fails, error code), given the typed value."""
    if f.kind == "text":
        return F.lit(False), "type"
    if f.kind == "email":
        return ~email_ok(c), "email"
    if f.kind in ("date", "double", "boolean"):
        return typed.isNull(), "type"
    if f.kind == "enum":
        return ~enum_ok(c, f.values), "enum"
    if f.kind == "uuid":
        return ~uuid_ok(c), "uuid"
    raise ValueError(f.kind)


def _source_col(df: DataFrame, name: str) -> Column:
    # An absent column counts as NULL, that is, missing.
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def _error(f: Field, c: Column, typed: Column) -> Column:
    bad, code = _bad(f, c, typed)
    err = F.when(F.lit(False), F.lit(None).cast("struct<field:string,code:string>"))
    if f.required:
        err = F.when(c.isNull(), F.struct(F.lit(f.name).alias("field"), F.lit("missing").alias("code")))
    return err.when(c.isNotNull() & bad, F.struct(F.lit(f.name).alias("field"), F.lit(code).alias("code")))


def check(df: DataFrame, contract: Contract, keep=None, raw_prefix: str | None = None) -> DataFrame:
    """``keep`` columns, ``valid``, ``errors`` and typed fields (NULL when not valid).

    With ``raw_prefix`` the original field values are kept too, as
    ``<prefix><field>``, so rejects can be written with what was received.
    Typed values and then errors are produced once per row each (as
    generated columns), so filtering on ``valid`` later does not repeat the
    parsing and pattern matching.
    """
    keep = list(keep or [])
    raw = {f.name: _source_col(df, f.name) for f in contract.fields}
    typed = F.struct(*[_typed(f, raw[f.name]).alias(f.name) for f in contract.fields])
    staged = with_column_once(df, "__typed", typed)
    errors = F.array_compact(F.array(*[_error(f, raw[f.name], F.col(f"__typed.{f.name}")) for f in contract.fields]))
    staged = with_column_once(staged, "__errors", errors)
    valid = F.size(F.col("__errors")) == 0
    return staged.select(
        *[F.col(k) for k in keep],
        *([raw[f.name].alias(f"{raw_prefix}{f.name}") for f in contract.fields] if raw_prefix else []),
        valid.alias("valid"),
        F.col("__errors").alias("errors"),
        *[F.when(valid, F.col(f"__typed.{f.name}")).alias(f.name) for f in contract.fields],
    )


def validate(df: DataFrame, contract: Contract, keep=None) -> DataFrame:
    """Every row with ``valid``, ``errors`` and typed fields; ``keep`` columns first."""
    return check(df, contract, keep=keep)


def valid_rows(checked: DataFrame, contract: Contract, keep=None) -> DataFrame:
    """Typed valid rows of a :func:`check` result."""
    keep = list(keep or [])
    return checked.filter(F.col("valid")).select(*keep, *contract.field_names)


def reject_rows(checked: DataFrame, contract: Contract, keep=None, raw_prefix: str = "raw_") -> DataFrame:
    """Rejected rows of a :func:`check` result made with ``raw_prefix``: raw values and errors."""
    keep = list(keep or [])
    return checked.filter(~F.col("valid")).select(
        *keep,
        *[F.col(f"{raw_prefix}{n}").alias(n) for n in contract.field_names],
        "errors",
    )


def to_struct(df: DataFrame, contract: Contract, column: str = "record") -> Column:
    """The contract's fields packed into one struct, in field order."""
    return F.struct(*[F.col(n) for n in contract.field_names]).alias(column)


def to_json(contract: Contract, pretty: bool = False) -> Column:
    """One JSON object per row with every field of the contract, NULLs included."""
    options = {"ignoreNullFields": "false"}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(F.struct(*[F.col(n) for n in contract.field_names]), options)
