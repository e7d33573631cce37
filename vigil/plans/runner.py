"""One runner for scheduled reports, whatever their template.

A template is a function that takes the parameters of all its due definitions and
says what became of each.  The runner knows templates only by the names it is given,
so a new one needs no change here.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vigil.operators.gates import gate_passes
from vigil.session import join_path
from vigil.sources.sinks import write_section

OUTCOMES = "report_id long, builder_name string, status string, sections int, rows long, error string"
DELIVERIES = "report_id long, dt timestamp_ntz, trigger string"
ERRORS = "report_id long, err_time timestamp_ntz, source string, creator string, repr string, reported boolean"


class Outcome(NamedTuple):
    """Tables built and their rows in all, or why a report failed.  A report without
    anything to say isn't sent."""

    sections: int = 0
    rows: int = 0
    send: bool = True
    error: str | None = None


Template = Callable[[SparkSession, dict[int, dict], str], Mapping[int, Outcome]]


def reason(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}".strip().splitlines()[0]


def each_report(build: Callable[[dict], Mapping[str, DataFrame]]) -> Template:
    """A template from a function that gives the named tables of one report.  They are
    written below the report's number, in a folder for each value of ``section``."""

    def run(spark: SparkSession, infos: dict[int, dict], root: str) -> dict[int, Outcome]:
        outcomes = {}
        for number, info in infos.items():
            try:
                tables = build(info)
                for name, rows in tables.items():
                    (rows.withColumn("folder", F.col("section")).write.mode("overwrite")
                     .partitionBy("folder").parquet(join_path(root, str(number), name)))
                counts = [spark.read.schema(rows.schema).parquet(join_path(root, str(number), name)).count() for name, rows in tables.items()]
                outcomes[number] = Outcome(len(counts), sum(counts), any(counts))
            except Exception as exc:  # whatever a user's template does wrong fails this report alone
                outcomes[number] = Outcome(error=reason(exc))
        return outcomes

    return run


def _parameters(definition: Row) -> dict[str, Any]:
    info = json.loads(definition["info"])
    if not isinstance(info, dict):
        raise ValueError("parameters are not a JSON object")
    return info


def run_reports(spark: SparkSession, definitions: Iterable[Row], templates: Mapping[str, Template], root: str,
                at: dt.datetime) -> DataFrame:
    """Run ``definitions`` (id, builder_name, info, creator, and as ``problem`` why it
    can't run, if something is known already) and write below ``root``: the tables in a folder for each template, ``deliveries`` of the reports sent,
    ``errors`` of those that failed, and ``outcomes``, which are returned.

    A report fails if its parameters can't be read, its data gate doesn't pass or its
    template does; others are not affected.  Equal gates are tested once."""
    outcomes: dict[int, Outcome] = {}
    infos: dict[str, dict[int, dict]] = {}
    gates: dict[str, str | None] = {}
    definitions = list(definitions)
    for definition in definitions:
        name = definition["builder_name"]
        try:
            if definition["problem"]:
                raise ValueError(definition["problem"])
            info = _parameters(definition)
            if name not in templates:
                raise ValueError(f"unknown template {name!r}")
            gate = info.get("testSql")
            if gate and gate not in gates:
                try:
                    gates[gate] = None if gate_passes(spark.sql(gate)) else "gate failed"
                except Exception as exc:
                    gates[gate] = f"gate error: {reason(exc)}"
            if gate and gates[gate]:
                outcomes[definition["id"]] = Outcome(error=gates[gate])
            else:
                infos.setdefault(name, {})[definition["id"]] = info
        except ValueError as exc:
            outcomes[definition["id"]] = Outcome(error=f"bad definition: {exc}")
    for name, own in infos.items():
        outcomes |= templates[name](spark, own, join_path(root, name))
    rows, sent, errors = [], [], []
    for definition in definitions:
        number, outcome = definition["id"], outcomes[definition["id"]]
        status = "failed" if outcome.error else "sent" if outcome.send else "empty"
        tables = (outcome.sections, outcome.rows) if status == "sent" else (0, 0)
        rows.append((number, definition["builder_name"], status, *tables, outcome.error))
        if status == "sent":
            sent.append((number, at, "sys"))
        if outcome.error:
            errors.append((number, at, "mail", definition["creator"], outcome.error, False))
    for name, content, schema in (("deliveries", sent, DELIVERIES), ("errors", errors, ERRORS), ("outcomes", rows, OUTCOMES)):
        write_section(spark.createDataFrame(content, schema), join_path(root, name))
    return spark.read.schema(OUTCOMES).parquet(join_path(root, "outcomes"))
