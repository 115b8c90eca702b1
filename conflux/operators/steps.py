"""Run a job's steps over its sources.

A step is a dict with a ``name`` and one of:

* ``sql``: a Spark SQL query over the sources and earlier steps, by name;
  ``df`` always means the job's (first) source, not the previous step.
* ``type: filter`` with ``condition``: keep rows of the previous step where
  the SQL predicate is true (false and NULL drop the row).
* ``type: map`` with ``columns: {name: expression}``: add or replace columns
  of the previous step, one row out per row in; new columns go last.
* ``type: validate`` with ``contract``: check the previous step's rows
  against a :class:`conflux.functions.validation.Contract`.

Building steps runs no Spark job: each step is a lazy plan, registered as a
temporary view so that later SQL sees it, and Catalyst optimises the chain as
one plan (filters and column pruning reach the scans).
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.errors import ConfigError

STEP_TYPES = ("sql", "filter", "map", "validate")


def normalise_steps(steps) -> list:
    """Missing steps mean none; unnamed steps are named ``step_<n>``."""
    if steps is None:
        return []
    if not isinstance(steps, (list, tuple)):
        raise ConfigError("transformations must be a list")
    out = []
    for i, step in enumerate(steps, start=1):
        if not isinstance(step, dict):
            raise ConfigError("every step must be a dict")
        kind = step.get("type", "sql")
        if kind not in STEP_TYPES:
            raise ValueError(f"unknown step type {kind!r}; known: {list(STEP_TYPES)}")
        if kind == "sql" and not step.get("sql"):
            raise ConfigError(f"step {step.get('name') or i} needs sql")
        if kind == "filter" and not step.get("condition"):
            raise ConfigError(f"filter step {step.get('name') or i} needs a condition")
        if kind == "map" and not isinstance(step.get("columns"), dict):
            raise ConfigError(f"map step {step.get('name') or i} needs columns: {{name: expression}}")
        if kind == "validate" and step.get("contract") is None:
            raise ConfigError(f"validate step {step.get('name') or i} needs a contract")
        out.append({**step, "type": kind, "name": step.get("name") or f"step_{i}"})
    return out


class ViewScope:
    """Temp views registered by one job, dropped afterwards with shadowed views restored.

    Temp views are session-wide; a job's ``df`` must not leak into the next
    job or into the caller's own views. Frames already built keep their
    analysed plans, so dropping the views does not affect them.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._shadowed: dict = {}
        self._names: list = []

    def register(self, name: str, df: DataFrame) -> None:
        if name not in self._names:
            if self.spark.catalog.tableExists(name) and self._is_temp(name):
                self._shadowed[name] = self.spark.table(name)
            self._names.append(name)
        df.createOrReplaceTempView(name)

    def _is_temp(self, name: str) -> bool:
        try:
            return bool(self.spark.catalog.getTable(name).isTemporary)
        except Exception:
            return False

    def close(self) -> None:
        for name in reversed(self._names):
            self.spark.catalog.dropTempView(name)
            if name in self._shadowed:
                self._shadowed[name].createOrReplaceTempView(name)
        self._names.clear()
        self._shadowed.clear()


@contextmanager
def view_scope(spark: SparkSession):
    """A :class:`ViewScope` closed when the block ends."""
    scope = ViewScope(spark)
    try:
        yield scope
    finally:
        scope.close()


def apply_steps(spark: SparkSession, inputs: dict, steps, scope: ViewScope | None = None):
    """Apply steps to named inputs; return ``(output, {step_name: DataFrame})``.

    ``inputs`` maps view names to frames and must contain ``df``. With no
    steps the output is ``df``. The views stay registered in ``scope`` (or
    are dropped on return when no scope is given).
    """
    steps = normalise_steps(steps)
    own_scope = scope is None
    scope = scope or ViewScope(spark)
    try:
        for name, df in inputs.items():
            scope.register(name, df)
        current = inputs["df"]
        frames: dict = {}
        for step in steps:
            kind = step["type"]
            if kind == "sql":
                current = spark.sql(step["sql"])
            elif kind == "filter":
                current = current.filter(F.expr(step["condition"]))
            elif kind == "map":
                current = current.withColumns({k: F.expr(v) for k, v in step["columns"].items()})
            elif kind == "validate":
                from conflux.functions.validation import validate

                current = validate(current, step["contract"], keep=step.get("keep"))
            frames[step["name"]] = current
            scope.register(step["name"], current)
        return current, frames
    finally:
        if own_scope:
            scope.close()
