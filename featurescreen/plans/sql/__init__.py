"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state, one file per job.

Each file reads the sample tables as views named ``loan_apps``, ``oot_apps``, ``upload_lines`` and
``partners`` and returns the job's columns; tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
