"""Reference SQL for the jobs, as DuckDB text over the raw tables.

Each ``<job>.sql`` file beside a job's module states, in plain SQL over the
tables registered as views under their own names, what the job returns.
The test suite runs them in DuckDB and compares the results with the
Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("gridiron.plans", "gridiron.streaming")


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL text}`` for every job that has reference SQL."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
