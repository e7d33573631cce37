"""Report compositions: sections built from the operators, stacked into one
long table with a ``section`` column so they are written in a single job
(shared scans and shuffles are computed once and reused across sections)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.numbers import format_cell
from vigil.functions.text import html_escape
from vigil.operators.changes import (
    classify_change, drill_down, is_rising, rank_changes, top_contributors, top_movers)
from vigil.operators.periods import Periods, period_diff, period_total, ratio
from vigil.operators.rules import Rule, flag_cells

CHANGE_COLUMNS = ["section", "parent", "key", "previous", "current", "change", "ratio", "rank"]


def change_report(two_days: DataFrame, key: str, detail: str, date: str, measure: Column,
                  periods: Periods, threshold: float = 0.05, show_details: int = 3,
                  detail_limit: int = 5, movers: int = 10, link: str | None = None,
                  agg: str = "sum", money: str = "decimal(38,2)") -> DataFrame:
    """Period comparison report, stacked: 'total' (all rows of both dates),
    'movers' (largest absolute changes), one section per bucket (ranked), and
    'detail' (top children of the first ``show_details`` keys of every
    bucket, in each parent's direction)."""
    diff = period_diff(two_days, [key], date, measure, periods, agg)
    total = period_total(two_days, date, measure, periods, agg=agg)
    ranked = rank_changes(classify_change(diff, threshold), key, "bucket", show_details)
    parents = ranked.where("drilled").select(key, is_rising(F.col("bucket"), F.col("change")).alias("rising"))
    children = top_contributors(
        drill_down(two_days, parents, key, detail, date, measure, periods, link), key, detail, detail_limit)

    def shaped(df: DataFrame, section: Column, parent: Column, k: Column) -> DataFrame:
        return df.select(section.alias("section"), parent.cast("string").alias("parent"),
                         k.cast("string").alias("key"), F.col("previous").cast(money).alias("previous"),
                         F.col("current").cast(money).alias("current"),
                         F.col("change").cast(money).alias("change"),
                         ratio(F.col("change"), F.col("previous")).alias("ratio"),
                         F.col("rank").cast("int").alias("rank"))

    none = F.lit(None)
    return (shaped(total.withColumn("rank", F.lit(1)), F.lit("total"), none, none)
            .unionByName(shaped(top_movers(diff, key, movers), F.lit("movers"), none, F.col(key)))
            .unionByName(shaped(ranked, F.col("bucket"), none, F.col(key)))
            .unionByName(shaped(children, F.lit("detail"), F.col(key), F.col(detail))))


def _tagged(df: DataFrame, conditions: Mapping[str, str | None]) -> DataFrame:
    tags = F.array(*[
        F.when(F.coalesce(F.expr(c) if c and c.strip() else F.lit(True), F.lit(False)), F.lit(name))
        for name, c in conditions.items()])
    return df.withColumn("series", F.explode(tags)).where(F.col("series").isNotNull())


def tagged_series(df: DataFrame, key: str, conditions: Mapping[str, str | None], value_expr: str,
                  having: str | None = None) -> DataFrame:
    """Any aggregate expression (SQL text such as ``sum(qty)``) per named
    condition and key: rows are tagged with every condition they meet and
    aggregated once per (key, series).  The tags multiply rows only inside the
    map side, before partial aggregation, so the shuffle carries groups, not
    rows.  ``having`` (an aggregate predicate) filters per series."""
    aggs = [F.expr(value_expr).alias("value")]
    if having:
        aggs.append(F.expr(having).alias("_having"))
    grouped = _tagged(df, conditions).groupBy(key, "series").agg(*aggs)
    if having:
        grouped = grouped.where(F.col("_having")).drop("_having")
    return grouped


def tagged_measures(df: DataFrame, key: str, conditions: Mapping[str, str | None],
                    measures: Sequence[tuple[str, str | None]]) -> DataFrame:
    """:func:`tagged_series` for several (value, having) pairs in one pass over the
    rows: (key, series, measure, value), where ``measure`` is the place of the pair."""
    found = F.array(*[
        F.struct(F.lit(n).alias("measure"), F.expr(value).cast("double").alias("value"),
                 (F.expr(having) if having else F.lit(True)).alias("kept"))
        for n, (value, having) in enumerate(measures)])
    grouped = _tagged(df, conditions).groupBy(key, "series").agg(found.alias("found"))
    return (grouped.select(F.col(key).alias("key"), "series", F.explode("found").alias("m"))
            .where("m.kept").select("key", "series", "m.measure", "m.value"))


def flagged_cells_html(rows: DataFrame, by: str, order: list[Column], columns: list[str],
                      rules: list[Rule], limit: int = 10) -> DataFrame:
    """One bounded HTML table per group: the first ``limit`` rows in
    ``order`` with escaped cells, each coloured by the first of ``rules`` that
    it matches (labels are CSS colours), plus the group's row count.  Only ``limit`` rows per group are
    ever collected, after a rank filter that Spark applies per map task."""
    ranked = (flag_cells(rows, rules, "_colour")
              .withColumn("_rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
              .where(F.col("_rank") <= limit))
    ruled = {rule.column for rule in rules}

    def cell(column: str) -> Column:
        style = F.lit("")
        if column in ruled:
            style = F.coalesce(F.concat(F.lit(' style="background-color:'), F.col(f"{column}_colour"), F.lit('"')), style)
        return F.concat(F.lit("<td"), style, F.lit(">"), html_escape(F.col(column).cast("string")), F.lit("</td>"))

    row_html = F.concat(F.lit("<tr>"), *map(cell, columns), F.lit("</tr>"))
    header = "<tr>" + "".join(f"<th>{c}</th>" for c in columns) + "</tr>"
    tables = (ranked.groupBy(by).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_rank"), row_html.alias("h")))).alias("_rows"))
        .select(by, F.concat(F.lit(f"<table>{header}"),
                             F.array_join(F.transform("_rows", lambda r: r["h"]), ""),
                             F.lit("</table>")).alias("html")))
    counts = rows.groupBy(by).agg(F.count(F.lit(1)).alias("total"))
    return tables.join(counts, by)


def _md_cell(col: Column, numeric: bool) -> Column:
    """Markdown cell text: numbers as alert cells ('-' when missing), text
    escaped so pipes, angle brackets and ampersands cannot break the table."""
    if numeric:
        return format_cell(col)
    return F.replace(html_escape(F.coalesce(col.cast("string"), F.lit("-"))), F.lit("|"), F.lit("&#124;"))


def markdown_tables(rows: DataFrame, by: str, order: list[Column], columns: Mapping[str, bool],
                    limit: int = 10, title: str | None = None) -> DataFrame:
    """One markdown table per group: optional title, header, the first
    ``limit`` rows in ``order``, and a closing line with the total when rows
    were left out.  Returns (group, shown, total, markdown)."""
    ranked = (rows.withColumn("_rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
              .where(F.col("_rank") <= limit))
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *[_md_cell(F.col(c), numeric) for c, numeric in columns.items()]),
                    F.lit(" |"))
    header = "| " + " | ".join(columns) + " |\n|" + "---|" * len(columns)
    lead = (f"### {title}\n\n" if title else "") + header
    tables = (ranked.groupBy(by).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_rank"), line.alias("l")))).alias("_lines"),
        F.count(F.lit(1)).alias("shown")))
    counts = rows.groupBy(by).agg(F.count(F.lit(1)).alias("total"))
    joined = tables.join(counts, by)
    body = F.array_join(F.transform("_lines", lambda r: r["l"]), "\n")
    closing = F.when(F.col("total") > F.col("shown"),
                     F.concat(F.lit("\n\n"), F.col("total").cast("string"), F.lit(" rows in total"))) \
        .otherwise(F.lit(""))
    return joined.select(by, "shown", "total",
                         F.concat(F.lit(lead + "\n"), body, closing).alias("markdown"))


def feed_cards(rows: DataFrame, by: str, order: list[Column], title: Column, url: Column, picture: Column,
               limit: int = 3) -> DataFrame:
    """Per group, the first ``limit`` rows in ``order``; then rows missing a
    title, URL or picture are dropped; the rest become cards in that order.
    Groups left without a card give no row."""
    ranked = (rows.withColumn("_rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
              .where(F.col("_rank") <= limit)
              .select(by, "_rank", title.alias("title"), url.alias("messageURL"), picture.alias("picURL"))
              .dropna(subset=["title", "messageURL", "picURL"]))
    return ranked.groupBy(by).agg(
        F.array_sort(F.collect_list(F.struct("_rank", "title", "messageURL", "picURL"))).alias("_cards")
    ).select(by, F.transform("_cards", lambda c: F.struct(c["title"].alias("title"),
                                                         c["messageURL"].alias("messageURL"),
                                                         c["picURL"].alias("picURL"))).alias("cards"))


def card_text(cards: Column, placeholder: str = "[empty message]") -> Column:
    """Loggable text of a feed-card message: 'title url picture' per card,
    one per line; the placeholder when there is no card."""
    lines = F.transform(cards, lambda c: F.concat_ws(" ", c["title"], c["messageURL"], c["picURL"]))
    return F.when(F.coalesce(F.size(cards), F.lit(0)) <= 0, F.lit(placeholder)).otherwise(F.array_join(lines, "\n"))


def message_text(msgtype: Column, text: Column, cards: Column, placeholder: str = "[empty message]") -> Column:
    """Loggable text of any message: the card lines of a feed-card message,
    the text of a text or markdown message, the placeholder when empty."""
    plain = F.when(F.coalesce(F.trim(text), F.lit("")) == "", F.lit(placeholder)).otherwise(text)
    return F.when(msgtype == "feedCard", card_text(cards, placeholder)).otherwise(plain)
