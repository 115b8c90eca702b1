"""conflux: configuration-driven batch ETL on Spark.

A job is a plain Python dict. It reads one or more sources, transforms them
with named SQL steps, filters, column maps, contract checks or user callbacks,
and writes the result to one or more sinks. Every data step is a DataFrame or
Spark SQL plan, so Catalyst prunes columns, pushes filters into scans and
picks join strategies; the Python here only composes those plans.

Public entry points:

* :func:`conflux.plans.jobs.run_jobs` runs a whole configuration.
* :func:`conflux.plans.jobs.run_job` / :func:`build_job` run or plan one job.
* :func:`conflux.sources.read_source` and :func:`conflux.sinks.write_sinks`
  are the reader and writer used by jobs.
* :func:`conflux.functions.validation.validate` checks rows against a typed
  contract, as column expressions.
"""

from conflux.errors import ConfigError, JobError
from conflux.plans.jobs import build_job, run_job, run_jobs, check_config
from conflux.sources import read_source, read_sources
from conflux.sinks import write_sink, write_sinks, read_back

__all__ = [
    "ConfigError",
    "JobError",
    "build_job",
    "run_job",
    "run_jobs",
    "check_config",
    "read_source",
    "read_sources",
    "write_sink",
    "write_sinks",
    "read_back",
]
