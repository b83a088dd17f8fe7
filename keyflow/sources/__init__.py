"""Log readers, file logs, changelogs and versioned tables."""

from keyflow.sources.logs import SCHEMAS, read_log, records

__all__ = ["SCHEMAS", "read_log", "records"]
