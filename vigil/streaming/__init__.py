"""Streaming jobs: file streams with checkpoints feeding idempotent keyed
state tables, or per-key state with event-time timers.

Where a job's final result can be stated as plain SQL over the source tables,
that statement sits beside the job as ``<job name>.sql``.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
