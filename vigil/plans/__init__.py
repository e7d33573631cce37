"""Jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

Where a job's result can be stated as plain SQL over the source tables, that
statement sits beside the job as ``<job name>.sql``; :func:`sql_text` loads it
so tests can run it on another engine and compare.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The plain-SQL statement of what job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
