"""Parameters of a vocabulary sync run."""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass, replace

# Session setting, then environment variable, that pin the run date of jobs that do
# not receive one explicitly.
RUN_DATE_CONF = "spark.termsync.runDate"
RUN_DATE_ENV = "TERMSYNC_RUN_DATE"

# Constants of the sync: custom ids start here, and generated rows carry this
# validity interval.
ID_FLOOR = 2_000_000_000
VALID_START = _dt.date(1970, 1, 1)
VALID_END = _dt.date(2099, 12, 31)


@dataclass(frozen=True)
class SyncConfig:
    """Options of one sync run.

    The defaults reproduce the behaviour of the original vocabulary-sync SQL, including
    its surprises.  ``literal_prefix=True``, ``null_safe=True`` and
    ``reverse_label="Mapped from"`` are the safer choices for new deployments.

    prefix          vocabulary ids the sync owns start with this (SQL ``LIKE prefix%``)
    reference_tag   ``vocabulary_reference`` of vocabularies the sync registers
    id_floor        first custom concept id
    run_date        date written as ``vocabulary_version`` of registered vocabularies;
                    ``None`` means the session's ``spark.termsync.runDate``, else the
                    ``TERMSYNC_RUN_DATE`` environment variable, else today
    reverse_label   relationship id of the reverse mapping edge
    literal_prefix  match the prefix literally instead of as a ``LIKE`` pattern, so
                    ``_`` is not a wildcard
    null_safe       let NULLs equal NULLs in natural keys and in the change test
    """

    prefix: str = "CH_"
    reference_tag: str = "CH generated"
    id_floor: int = ID_FLOOR
    run_date: _dt.date | str | None = None
    reverse_label: str = "Maps from"
    literal_prefix: bool = False
    null_safe: bool = False

    def with_options(self, **changes) -> "SyncConfig":
        return replace(self, **changes)

    def resolved_run_date(self, spark=None) -> str:
        """The run date as ``yyyy-MM-dd``."""
        value = self.run_date
        if value is None and spark is not None:
            value = spark.conf.get(RUN_DATE_CONF, None)
        if value is None:
            value = os.environ.get(RUN_DATE_ENV) or None
        if value is None:
            value = _dt.date.today()
        if isinstance(value, _dt.date):
            return value.isoformat()
        return _dt.date.fromisoformat(str(value)).isoformat()
