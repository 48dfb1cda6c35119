"""Independent SQL statements of what the jobs return, for cross-checking.

Each ``sql/<query>.sql`` file (batch jobs in ``martlet/plans/sql``, streams
in ``martlet/streaming/sql``) states one job's result as a single DuckDB
query over the input tables registered as views under their own names, with
the jobs' default parameters. They recompute results the slow, obvious way
(for example, pairing every action with every open, or re-aggregating the
order history for each snapshot day), so agreement with the Spark jobs is a
meaningful check of the distributed algorithms. A stream's statement is the
result it must hold once all input has been processed.
"""

from __future__ import annotations

from importlib import resources

FOLDERS = (("martlet.plans", "sql"), ("martlet.streaming", "sql"))


def _files() -> dict[str, object]:
    found = {}
    for package, folder in FOLDERS:
        for p in resources.files(package).joinpath(folder).iterdir():
            if p.name.endswith(".sql"):
                found[p.name[:-4]] = p
    return found


def names() -> list[str]:
    """Queries that have a reference statement."""
    return sorted(_files())


def load(name: str) -> str:
    """The reference statement of query ``name``."""
    return _files()[name].read_text()
