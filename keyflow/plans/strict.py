"""Strict runs: the first record that a job cannot process ends it.

Jobs set bad records aside by default (``on_error="skip"``). With ``on_error="fail"`` a job
raises :class:`BadRecord`, which names the failing record of smallest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BadRecord(ValueError):
    """A record that a job could not process."""

    def __init__(self, job: str, seq: int, value: str | None, reason: str):
        super().__init__(f"{job} cannot process the record at seq {seq} ({reason}): {value!r}")
        self.job, self.seq, self.value, self.reason = job, seq, value, reason


def check(job: str, failing: DataFrame, on_error: str) -> None:
    """Raise for the first of the ``failing`` records (``seq, value, reason``) if
    ``on_error`` is ``fail``; with ``skip`` they are not even computed."""
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    if on_error == "fail":
        first = failing.agg(F.min(F.struct("seq", "value", "reason"))).first()[0]
        if first is not None:
            raise BadRecord(job, *first)
