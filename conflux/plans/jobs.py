"""Run configured jobs: extract, transform, load, in one Spark session.

A configuration is a dict (or a module / object with attributes)::

    {
        "etl_config": {
            "job1": {
                "source": {...} or [{...}, ...],
                "transformations": [{"name": ..., "sql": ...}, ...],  # optional
                "sink": {...} or [{...}, ...],
                "extract_callback": fn,     # optional, replaces reading
                "transform_callback": fn,   # optional, replaces all steps
                "load_callback": fn or [fn, ...],  # optional, replaces writing
            },
        },
        "etl_dags": {"jobs_order": ["job1", ...]},  # optional
    }

Callbacks receive a :class:`JobContext` first (``spark``, ``job``, ``df``,
``frames``, ``shared_context``) and the stage's config by keyword
(``source=``, ``transformations=``, ``sink=``). Extract and transform
callbacks must return a DataFrame; load callbacks' return values are ignored.

The caller owns the session; nothing here stops it. A job's temp views are
dropped when it finishes, restoring any the caller had under those names.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from conflux.errors import ConfigError, JobError
from conflux.operators.steps import ViewScope, apply_steps, normalise_steps
from conflux.operators.profile import computed_once
from conflux.plans.audit import append_audit, audit_rows, new_run_id
from conflux.plans.config import check_config
from conflux.sinks.writers import materialise, normalise_sinks, read_back, write_sinks
from conflux.sources.readers import read_sources


# Stage messages name jobs, stages, sources and sinks only; options, URLs and secrets never appear.
logger = logging.getLogger("conflux.jobs")


@dataclass
class JobContext:
    """What callbacks receive: the session, the job's name and config, its frames and a shared dict."""
    spark: SparkSession
    job: str
    config: dict
    shared_context: dict
    df: DataFrame | None = None
    frames: dict = field(default_factory=dict)


@dataclass
class BuiltJob:
    """A planned job: its output, named sources and steps, rejects and frames to release afterwards."""
    name: str
    output: DataFrame
    sources: dict
    steps: dict
    context: JobContext
    rejects: dict = field(default_factory=dict)
    persisted: list = field(default_factory=list)


@dataclass
class JobRun:
    """A finished job: its output, the sinks written and the audit rows of the run."""
    name: str
    output: DataFrame
    sinks_written: list
    audit: DataFrame | None = None
    built: BuiltJob | None = None


def _source_names(source) -> list:
    names = []
    for src in _source_list(source):
        if isinstance(src, dict):
            names.append(f"{src.get('name') or 'df'} ({src.get('type')})")
    return names


def _source_list(source) -> list:
    if isinstance(source, dict):
        return [source]
    return list(source or [])


def _quarantine_sources(spark: SparkSession, source, job: str):
    """Read sources that have a reject sink: write malformed rows there, keep the rest.

    Returns the source config with those sources replaced by their loaded
    rows (type ``frame``), the reject frames by source name, and the parsed
    frames to unpersist after the run.
    """
    from conflux.sinks.writers import write_sink
    from conflux.sources.readers import read_with_rejects

    rejects: dict = {}
    persisted: list = []
    replaced = []
    for src in _source_list(source):
        if not isinstance(src, dict) or src.get("rejects") is None:
            replaced.append(src)
            continue
        loaded, bad, parsed = read_with_rejects(spark, src, job=job)
        persisted.append(parsed)
        try:
            write_sink(bad, src["rejects"])
        except Exception as exc:
            raise JobError(job, "extract", f"reject sink failed: {type(exc).__name__}") from None
        rejects[src.get("name") or "df"] = bad
        replaced.append({k: v for k, v in src.items() if k != "rejects"} | {"type": "frame", "frame": loaded})
    if isinstance(source, dict):
        return replaced[0], rejects, persisted
    return replaced, rejects, persisted


def _expect_frame(value, job: str, stage: str) -> DataFrame:
    if not isinstance(value, DataFrame):
        raise JobError(job, stage, f"callback returned {type(value).__name__}, not a DataFrame")
    return value


def build_job(
    spark: SparkSession,
    job: dict,
    name: str = "job",
    *,
    connections=None,
    shared_context: dict | None = None,
    scope: ViewScope | None = None,
) -> BuiltJob:
    """Plan a job's extract and transform stages; runs no Spark job unless a callback does."""
    ctx = JobContext(spark, name, job, shared_context if shared_context is not None else {})
    own_scope = scope is None
    scope = scope or ViewScope(spark)
    try:
        extract_cb = job.get("extract_callback")
        rejects: dict = {}
        persisted: list = []
        if extract_cb is not None:
            df = _expect_frame(extract_cb(ctx, source=job.get("source")), name, "extract")
            src = job.get("source")
            sources = {"df": df}
            if isinstance(src, dict) and src.get("name"):
                sources[src["name"]] = df
        else:
            source, rejects, persisted = _quarantine_sources(spark, job.get("source"), name)
            sources = read_sources(spark, source, job=name, connections=connections)
        ctx.df = sources["df"]
        ctx.frames = dict(sources)
        transform_cb = job.get("transform_callback")
        steps = job.get("transformations")
        if transform_cb is not None:
            for view, frame in sources.items():
                scope.register(view, frame)
            output = _expect_frame(transform_cb(ctx, transformations=steps), name, "transform")
            step_frames: dict = {}
        else:
            try:
                output, step_frames = apply_steps(spark, sources, steps, scope)
            except (ConfigError, ValueError):
                raise
            except Exception as exc:
                raise JobError(name, "transform", f"{type(exc).__name__}: {exc}") from None
        ctx.df = output
        ctx.frames.update(step_frames)
        return BuiltJob(name, output, sources, step_frames, ctx, rejects, persisted)
    finally:
        if own_scope:
            scope.close()


def _load(built: BuiltJob, job: dict, connections=None) -> list:
    name = built.name
    load_cb = job.get("load_callback")
    if load_cb is None:
        return write_sinks(built.output, job["sink"], job=name, connections=connections)
    callbacks = list(load_cb) if isinstance(load_cb, (list, tuple)) else [load_cb]
    ctx = built.context
    if len(callbacks) > 1:
        ctx.df = materialise(built.output)
    done: list = []
    for cb in callbacks:
        label = getattr(cb, "__name__", repr(cb))
        try:
            cb(ctx, sink=job.get("sink"))
        except JobError:
            raise
        except Exception as exc:
            raise JobError(name, "load", f"load callback {label!r} failed: {type(exc).__name__}: {exc}", done) from None
        done.append(label)
    return done


def _audit(spark, built: BuiltJob, job: dict, name: str, written: list, connections, audit, run_id):
    """Count every source, step, sink and reject set of the run and append the rows to ``audit``."""
    if audit is None:
        return None
    entries = []
    src = job.get("source")
    if isinstance(src, (list, tuple)):
        for s in src:
            entries.append(("extract", s["name"], built.sources[s["name"]]))
    else:
        label = (src or {}).get("name") if isinstance(src, dict) else None
        entries.append(("extract", label or "df", built.sources["df"]))
    for step_name, frame in built.steps.items():
        entries.append(("transform", step_name, frame))
    if job.get("load_callback") is None:
        for sink in normalise_sinks(job["sink"]):
            entries.append(("load", sink["name"], read_back(spark, sink, connections=connections)))
    for src_name, bad in built.rejects.items():
        entries.append(("reject", src_name, bad))
    rows = audit_rows(spark, name, entries, run_id or new_run_id())
    try:
        return append_audit(rows, audit)
    except Exception as exc:
        raise JobError(name, "audit", f"{type(exc).__name__}", written) from None


def run_job(
    spark: SparkSession,
    job: dict,
    name: str = "job",
    *,
    connections=None,
    audit: dict | None = None,
    run_id: str | None = None,
    shared_context: dict | None = None,
) -> JobRun:
    """Extract, transform and load one job.

    With ``audit`` (a sink dict) one row per source, step and sink is
    appended there: ``(run_id, job, stage, name, row_count)``, sink counts
    taken from what is read back. The run's rows are read back from there and
    returned. Steps are kept while the job runs, so each is computed once for
    the sinks and its count.
    """
    logger.info("job %s: extract %s", name, ", ".join(sorted(k for k in _source_names(job.get("source")))))
    built = build_job(spark, job, name, connections=connections, shared_context=shared_context)
    logger.info("job %s: transform %d step(s)", name, len(built.steps))
    try:
        with computed_once(built.steps.values() if audit is not None else ()):
            written = _load(built, job, connections)
            logger.info("job %s: load wrote %s", name, ", ".join(written) or "nothing")
            audit_df = _audit(spark, built, job, name, written, connections, audit, run_id)
    finally:
        for frame in built.persisted:
            frame.unpersist()
    return JobRun(name, built.output, written, audit_df, built)


def job_order(config: dict) -> list:
    """Job names in ``etl_dags.jobs_order``, else in the order the configuration lists them."""
    dags = config.get("etl_dags") or {}
    order = dags.get("jobs_order") if isinstance(dags, dict) else None
    return list(order) if order is not None else list(config["etl_config"].keys())


def run_jobs(spark: SparkSession, config, *, connections=None, audit: dict | None = None) -> dict:
    """Run every job of a configuration in ``etl_dags.jobs_order`` (else listed order).

    The shape is checked before anything is read. The first failure stops
    the run; the error names the job, the stage and the sinks already written.
    """
    config = check_config(config)
    runs: dict = {}
    shared: dict = {}
    for name in job_order(config):
        job = config["etl_config"][name]
        logger.info("running job %s", name)
        try:
            runs[name] = run_job(spark, job, name, connections=connections, audit=audit, shared_context=shared)
        except JobError:
            raise
        except ConfigError as exc:
            raise JobError(name, "config", str(exc)) from None
    return runs
