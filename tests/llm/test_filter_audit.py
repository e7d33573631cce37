import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm.filter_audit import RANGE, absent, audit_filter_orders, merged, text_failures

MARKS = {"good": "good_lost", "toxic": "toxic_lost"}


def run_every_order(rows, names):
    """Apply the filters one after the other, in each order, to (part, doc_id, failed
    filters, good, toxic) rows with different ids."""
    out, shapley = {}, {}
    parts = {part or "" for part, *_ in rows}
    for part in parts:
        own = [row[1:] for row in rows if (row[0] or "") == part]
        for order in permutations(names):
            left, gone = own, []
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[1]]
                out[part, "".join(order), step] = [
                    len(left) - len(removed), len(removed), sum(name in row[1] for row in gone),
                    sum(set(row[1]) == {name} for row in own), sum(bool(row[2]) for row in removed), sum(bool(row[3]) for row in removed)]
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
                gone, left = gone + removed, [row for row in left if name not in row[1]]
    return sorted((part, order, step, *counts, shapley[part, order[step - 1]]) for (part, order, step), counts in out.items())


def table(spark, rows, names):
    """Rows with a null in place of about every second false, and a clashing column."""
    full = [(part, doc_id, *(True if name in failed else (None, False)[(doc_id or 0) % 2] for name in names), good, toxic, 1)
            for part, doc_id, failed, good, toxic in rows]
    columns = ", ".join(f"{name} boolean" for name in [*names, "good", "toxic"])
    return spark.createDataFrame(full, f"part string, doc_id long, {columns}, step int")


@pytest.mark.parametrize("names", ["ABCDE", "XY"])
def test_equals_running_every_order(spark, names):
    draw = random.Random(3)
    ids = draw.sample(range(-RANGE, 3 * RANGE), 400)
    rows = [(draw.choice(["en", "en", "de", None]), doc_id, "".join(name for name in names if draw.random() < 0.3),
             draw.choice([True, False, None]), draw.random() < 0.1) for doc_id in ids]
    rows.append(("clean", 5, "", True, False))
    found = audit_filter_orders(table(spark, rows, names), list(names), MARKS)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == run_every_order(rows, names)


def test_repeated_and_missing_ids_are_one_document(spark):
    rows = [("en", 1, "A", True, False), ("en", 1, "A", True, False), ("en", None, "B", False, False), ("en", None, "", False, False)]
    found = audit_filter_orders(table(spark, rows, "AB"), ["A", "B"], MARKS).where("filter_order = 'AB'").orderBy("step")
    assert [(row.kept, row.removed, row.good_lost) for row in found.collect()] == [(1, 1, 1), (0, 1, 0)]


def test_empty_table(spark):
    assert audit_filter_orders(table(spark, [], "AB"), ["A", "B"], MARKS).count() == 0


def test_sorted_lists():
    draw = np.random.default_rng(4)
    for size in (0, 1, 5, 300):
        for other in (0, 1, 7, 40):
            a, b = (np.sort(draw.choice(400, n, replace=False)) for n in (size, other))
            assert absent(a, b).tolist() == np.setdiff1d(a, b).tolist()
            assert merged(a, b).tolist() == np.union1d(a, b).tolist()


def test_text_conditions(spark, make_docs):
    """Invented texts around each limit."""
    hundred = " ".join(f"w{n}" for n in range(100))
    texts = [hundred, hundred, " ".join(["w"] * 21 + [f"v{n}" for n in range(79)]), " ".join(["w"] * 20 + [f"v{n}" for n in range(80)]),
             None, "", "A234567890", "A23456789", "a|b", "Ä b \x1cc", hundred.upper(), " " + hundred + "\r\n\t" * 50000 + "x * y", hundred]
    found = {row.doc_id: [name for name in "ABCDE" if row[name]] for row in text_failures(
        make_docs([(doc_id, text) for doc_id, text in enumerate(texts)])).collect()}
    seen = set()
    for doc_id, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        assert found[doc_id] == [name for name, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text), "E": text in seen}.items() if fails], text[:20]
        seen.add(text)


def test_text_conditions_of_rows_without_language_or_id(spark, make_docs):
    rows = make_docs([(7, "a", None, "web"), (7, "a", None, "web"), (None, "a", "en", "web"), (8, "a", "en", "web")])
    found = text_failures(rows).select(F.struct("part", "doc_id", "E")).collect()
    assert sorted(map(tuple, (row[0] for row in found)), key=str) == sorted(
        [("", 7, False), ("", 7, False), ("en", None, False), ("en", 8, True)], key=str)
