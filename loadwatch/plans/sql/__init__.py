"""DuckDB statements that state what some jobs return, one ``.sql`` file per
job, named for the job.  Tests run them over the same Parquet tables,
registered as views under their table names, and compare with Spark."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in this folder."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
