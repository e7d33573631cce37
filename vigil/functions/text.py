"""Text helpers: escaping, display width, address and mention extraction,
schedule lists and change descriptions.  All are native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.numbers import format_metric, format_percent

# E-mail address: local part of letters, digits, dot, underscore, percent,
# plus or hyphen; domain of dot-separated labels of letters, digits or hyphens
# ending in a label of two or more letters.  Dotted names and multi-part
# domains are taken whole (first.last@ops.example.co.uk).
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"

# Chat mention: a run of eleven digits, taken left to right without any
# boundary check, so a twelve-digit run yields its first eleven digits.
MENTION_PATTERN = r"[0-9]{11}"

# List separators in schedule fields: ASCII comma and full-width comma.
LIST_SEPARATORS = "[,，]"


def trim_white_space(col: Column) -> Column:
    """Text without white space of any kind at its ends (blanks, tabs, line ends,
    full-width and no-break spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def html_escape(col: Column) -> Column:
    """HTML-safe text: '&' first, then '<', '>', '"' and "'"; NULL gives ''."""
    out = F.coalesce(col, F.lit(""))
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                         ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def display_width(col: Column) -> Column:
    """Characters in the ASCII range count 1, all others (CJK, emoji) 2,
    counted in code points."""
    return F.char_length(col) + F.char_length(F.regexp_replace(col, r"[\x00-\x7F]", ""))


def extract_emails(col: Column) -> Column:
    """Every address in order of appearance, repeats kept; [] when none."""
    return F.coalesce(F.regexp_extract_all(col, F.lit(EMAIL_PATTERN), 0),
                      F.array().cast("array<string>"))


def extract_mentions(col: Column) -> Column:
    """All non-overlapping eleven-digit runs, left to right."""
    return F.coalesce(F.regexp_extract_all(col, F.lit(MENTION_PATTERN), 0),
                      F.array().cast("array<string>"))


def split_list(col: Column, allowed: list[str] | None = None) -> Column:
    """Split on ASCII or full-width commas, trim, drop blanks; with
    ``allowed`` keep known values only.  Repeats are removed keeping the
    first.  NULL or empty text gives []."""
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), LIST_SEPARATORS), trim_white_space)
    parts = F.filter(parts, lambda p: p != "")
    if allowed is not None:
        known = F.array(*[F.lit(a) for a in allowed])
        parts = F.filter(parts, lambda p: F.array_contains(known, p))
    return F.array_distinct(parts)


def empty_message(text: Column) -> Column:
    """A logged message counts as empty when its text, trimmed, is empty or
    the empty-result marker."""
    trimmed = trim_white_space(F.coalesce(text, F.lit("")))
    return (trimmed == "") | (trimmed == "[empty result]")


def describe_change(key: Column, previous: Column, current: Column, change: Column,
                    ratio: Column, link: Column | None = None,
                    link_template: str = "<a href=\"{link}\">{text}</a>",
                    escape_key: bool = True) -> Column:
    """'key: previous -> current ( +change, +ratio% )', wrapped in a link
    built from ``link_template`` when ``link`` is not NULL."""
    shown_key = html_escape(key) if escape_key else F.coalesce(key, F.lit(""))
    text = F.concat(shown_key, F.lit(": "), format_metric(previous), F.lit(" -> "),
                    format_metric(current), F.lit(" ( "), format_metric(change, signed=True),
                    F.lit(", "), format_percent(ratio, signed=True), F.lit(" )"))
    if link is None:
        return text
    before, rest = link_template.split("{link}", 1)
    middle, after = rest.split("{text}", 1)
    wrapped = F.concat(F.lit(before), link, F.lit(middle), text, F.lit(after))
    return F.when(link.isNull(), text).otherwise(wrapped)


def markdown_cell(text: Column) -> Column:
    """Text in a cell of a markdown table: escaped so that pipes, angle brackets,
    ampersands and line ends can't break the table; '-' when missing."""
    escaped = F.replace(html_escape(F.coalesce(text, F.lit("-"))), F.lit("|"), F.lit("&#124;"))
    return F.regexp_replace(escaped, r"\s*[\r\n]+\s*", " ")
