"""Errors raised by jobs. Messages never carry option values, URLs or secrets."""

from __future__ import annotations


class ConfigError(ValueError):
    """A job configuration has the wrong shape or an unknown setting."""


class JobError(RuntimeError):
    """A job failed in one of its stages.

    ``job`` and ``stage`` say where; ``sinks_written`` lists the sinks that had
    already been written when the failure happened, since writes are not
    rolled back.
    """

    def __init__(self, job: str, stage: str, reason: str, sinks_written=()):
        self.job = job
        self.stage = stage
        self.reason = reason
        self.sinks_written = list(sinks_written)
        written = ", ".join(self.sinks_written) if self.sinks_written else "none"
        super().__init__(
            f"job {job!r} failed in stage {stage!r}: {reason} (sinks already written: {written})"
        )


def scrub(message: str, secrets) -> str:
    """Remove every non-empty secret value from an error message."""
    text = str(message)
    for secret in secrets:
        if secret:
            text = text.replace(str(secret), "***")
    return text
