"""Near duplicates, repeated lines and vector search against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from vigil.llm import components, inner_products, line_dedup, simhash


def groups(nodes, links):
    """Smallest reachable node of each node."""
    low = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def distance(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 160)] + [(200, 200), (7, 6)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = groups([*range(61), *range(100, 160)], [link for link in links if link[0] != link[1]])
    assert {row.node: row.root for row in found} == want
    assert len(found) == len(want)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[n:n + size]), 42) for n in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


@pytest.mark.parametrize("block", [2048, 8])
def test_near_duplicate_groups(make_docs, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = random.Random(4)
    base = [[draw.choice("abcdefghij") * draw.randint(1, 5) for _ in range(120)] for _ in range(6)]
    rows = [(500, ""), (501, None), (502, "  \t\n"), (None, "One word"), (503, "one WORD"), (503, "one WORD"), (504, "É é")]
    for n in range(80):
        words = list(draw.choice(base))
        words[draw.randrange(120)] = str(n % 9)
        rows.append((n, " ".join(words)))
    found = simhash.near_duplicates(make_docs(rows)).collect()
    prints = [plain_fingerprint(text) for _, text in rows]
    low = groups(range(len(rows)), [(i, j) for i, j in combinations(range(len(rows)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4])
    first = {root: min((rows[n][0] for n in low if low[n] == root and rows[n][0] is not None), default=None) for root in set(low.values())}
    key = lambda item: (str(item[0]), item[1], str(item[2]))
    assert sorted(map(tuple, found), key=key) == sorted(
        ((rows[n][0], f"{prints[n]:016x}", first[low[n]]) for n in range(len(rows))), key=key)
    assert simhash.near_duplicates(make_docs([])).count() == 0


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs([(3, "same text"), (2, "Same text"), (5, "another one entirely"), (None, "same text")])
    left = simhash.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert {row.doc_id for row in left.collect()} == {2, 5, None}


def test_edit_check():
    draw = random.Random(2)
    for _ in range(4000):
        a, b = ("".join(draw.choices("abc", k=draw.randint(0, 8))) for _ in range(2))
        for edits in range(4):
            assert line_dedup.within_edits(a, b, edits) == (distance(a, b) <= edits)
    for _ in range(300):
        a = draw.choices("abcdefgh", k=draw.randint(30, 70))
        b = list(a)
        for _ in range(draw.randint(0, 6)):
            at = draw.randint(0, len(b))
            b[at:at + draw.randint(0, 1)] = draw.choices("abx", k=draw.randint(0, 1))
        apart = distance(a, b)
        for edits in range(7):
            assert line_dedup.within_edits(a, b, edits) == (apart <= edits)


@pytest.mark.parametrize("edits, crowd", [(1, 512), (2, 512), (1, 4)])
def test_line_links_lose_none(spark, monkeypatch, edits, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    draw = random.Random(edits)
    base = ["".join(draw.choices("abcdefgh ", k=draw.randint(24, 40))) for _ in range(8)]
    lines = set(base)
    for _ in range(70):
        line = list(draw.choice(base))
        for _ in range(draw.randint(0, 4)):
            at = draw.randint(0, len(line))
            line[at:at + draw.randint(0, 1)] = draw.choices("abc", k=draw.randint(0, 1))
        lines.add("".join(line))
    lines = sorted(lines)
    links = line_dedup.line_links(spark.createDataFrame(list(enumerate(lines)), "id long, line string"), edits).collect()
    want = [(i, j) for i, j in combinations(range(len(lines)), 2) if distance(lines[i], lines[j]) <= edits]
    assert {tuple(sorted(link)) for link in links} <= set(want)
    assert groups(range(len(lines)), links) == groups(range(len(lines)), want)


def test_templated_lines_of_different_length_are_linked(spark):
    lines = [f"the number of this order is {n}" for n in (*range(1200, 1300), *range(12000, 13000))]
    links = line_dedup.line_links(spark.createDataFrame(list(enumerate(lines)), "id long, line string"), 1).collect()
    assert set(groups(range(len(lines)), set(links)).values()) == {0}


@pytest.mark.parametrize("crowd", [512, 4])
def test_word_links_lose_none(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    draw = random.Random(crowd)
    base = [draw.choices("abcdefgh", k=size) for size in (5, 6, 7, 12, 19, 20, 39, 40, 70)]
    lines = {" ".join(line) for line in base}
    for _ in range(90):
        line = list(draw.choice(base))
        for _ in range(draw.randint(0, 5)):
            at = draw.randint(0, len(line))
            line[at:at + draw.randint(0, 1)] = draw.choices("abx", k=draw.randint(0, 1))
        lines.add(" ".join(line))
    lines = sorted(lines)
    links = line_dedup.word_links(spark.createDataFrame(list(enumerate(lines)), "id long, line string")).collect()
    words = [line.split() for line in lines]
    want = [(i, j) for i, j in combinations(range(len(lines)), 2)
            if 0 < distance(words[i], words[j]) <= line_dedup.changed_words(min(len(words[i]), len(words[j])))]
    assert {tuple(sorted(link)) for link in links} <= set(want)
    assert groups(range(len(lines)), links) == groups(range(len(lines)), want)


def test_each_key_of_a_line_is_passed_on_once_in_a_few_bytes():
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(40)]
    # Every run of words is in many lines, as in a large corpus.
    lines = [" ".join(draw.choices(words, k=40)) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"id": pa.array(range(3000), pa.int64()), "line": lines})
    dealt = list(line_dedup._dealt(1, 21, True)(iter([batch])))
    assert sum(len(offers) for part in dealt for offers in part.column("offers").to_pylist()) == 3000 * (3 * 3 + 1) * 22


def test_lines_that_share_many_keys_are_compared_once():
    words = [f"word{n}" for n in range(100)]
    lines = [" ".join(words), *(" ".join([*words[:at], "other", *words[at + 1:]]) for at in range(0, 100, 2))]
    batch = pa.RecordBatch.from_pydict({"id": pa.array(range(51), pa.int64()), "line": lines})
    dealt = pa.Table.from_batches(line_dedup._dealt(1, 21, True)(iter([batch])))
    alike = pa.concat_tables([line_dedup._alike(1)(dealt.slice(at, 1)) for at in range(len(dealt))])
    members = set(zip(alike.column(0).to_pylist(), alike.column("id").to_pylist()))
    assert {line for _, line in members} == set(range(51)) and len(members) < 2 * 51


def test_lines_of_other_words_are_told_apart_without_a_walk():
    class Line(list):
        def __getitem__(self, at):
            raise AssertionError("walked over")

    words = [f"word{n}" for n in range(100)]
    assert not line_dedup.within_edits(Line(words), Line([*words[:90], *"abcdefghij"]), 6)
    assert line_dedup.within_edits(Line(words), Line([*words[:96], *"abcd"]), 6)


def test_lines_with_a_replaced_word_go(make_docs):
    words = "every morning the harbour office prints a list of all ships that are due".split()
    changed = [" ".join([*words[:at], "something", *words[at + 1:]]) for at in range(len(words))]
    other = "every evening the fire station counts a box of all hoses that are dry"
    left = line_dedup.drop_repeated_lines(make_docs([(1, " ".join(words)), *enumerate(changed, 2), (90, other)]))
    assert {row.doc_id for row in left.collect()} == {1, 90}


def test_repeated_lines_go(make_docs):
    long = "a line that is long enough to be compared"
    docs = make_docs([(1, f"{long}\nshort\n\nown one"), (2, f"{long}!\nshort\n\nown two"), (3, f"{long}\nshort"), (4, ""), (5, None),
                      (None, "first of all"), (6, "first of all\nnew\nnew"), (7, "\n\n")])
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    rows = {row.doc_id: row for row in left.collect()}
    assert {key: row.text for key, row in rows.items()} == {
        1: f"{long}\nshort\n\nown one", 2: "\nown two", 4: "", 5: None, None: "first of all", 6: "new", 7: "\n\n"}
    assert rows[2].n_chars == len("\nown two")
    assert line_dedup.drop_repeated_lines(make_docs([])).count() == 0


def test_vector_search(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "CANDIDATES", 60)
    monkeypatch.setattr(inner_products, "QUERIES", 5)
    draw = np.random.default_rng(3)
    vectors = [(n, (draw.normal(size=24) * draw.exponential()).tolist()) for n in range(300)]
    vectors += [(300 + n, vectors[5][1]) for n in range(8)]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [float("inf")]), (450, []), (None, [1.0])]
    table = spark.createDataFrame([(*row, 0.5) for row in vectors + odd], "vec_id long, embedding array<double>, norm double")
    found = inner_products.top_inner_products(table, F.col("vec_id") % 10 == 5).collect()
    whole = {key: np.floor(256 * np.array(value)).astype(int) for key, value in vectors} | {450: np.zeros(24, int)}
    want = set()
    for query in (key for key in whole if key % 10 == 5):
        ranked = sorted((-int(whole[query] @ other), key) for key, other in whole.items() if key != query)[:5]
        want |= {(query, rank, key, -score) for rank, (score, key) in enumerate(ranked, 1)}
    assert {tuple(row) for row in found} == want and len(found) == len(want)
    assert inner_products.top_inner_products(table.where("vec_id < 0"), F.lit(True)).count() == 0
