import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from vigil.llm.collocations import BLANKS, BREAKS, collocations
from vigil.llm.words import WordSplitter, blocks


def brute_force(rows, longest=4, least=30, top=2000, covered=80):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = tuple(re.findall(r"[^ \t]+", piece))
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, words[at:at + size]) for at in range(len(words) - size + 1))
    found = {}
    for (lang, words), a in counts.items():
        if len(words) == 1 or a < least:
            continue
        cuts = [(2000000 * a // (l + r), k, l, r) for k in range(1, len(words))
                for l, r in [(counts[lang, words[:k]], counts[lang, words[k:]])]]
        found[lang, words] = (a, *min(cuts))
    hidden = {(lang, words[i:j]) for (lang, words), (longer, *_) in found.items()
              for i in range(len(words)) for j in range(i + 2, len(words) + 1)
              if j - i < len(words) and 100 * longer >= covered * counts[lang, words[i:j]]}
    rows = []
    for lang in totals:
        kept = sorted((-score, -a, " ".join(words).encode(), l, r) for (own, words), (a, score, _, l, r) in found.items()
                      if own == lang and (own, words) not in hidden)[:top]
        rows += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                 for rank, (score, a, phrase, l, r) in enumerate(kept, 1)]
    return sorted(rows)


def texts(seed):
    """Invented texts in which some words like to stand together."""
    draw = random.Random(seed)
    words = ["the", "Red", "house", "of", "NEW", "york", "city", "ünder", "x y", "a" * 40, "b"]
    rows = []
    for _ in range(150):
        parts = []
        for _ in range(draw.randrange(60)):
            parts.append(draw.choice([*words, "new York city", "Of the", "york CITY hall of"]))
            parts.append(draw.choice([" ", " ", " ", "  ", "\t ", ". ", ",", "\n", "\r\n"]))
        rows.append((draw.choice(["en", "en", "en", "de", None, ""]), "".join(parts)))
    return rows


ODD = [("en", None), (None, None), ("fr", ""), ("fr", " .\n"), ("en", "new york " * 5000), ("en", "z" * 10000)]


@pytest.mark.parametrize("sample, set_bits", [(0.2, 1 << 20), (0.0, 1 << 20), (1.0, 1 << 15)])
def test_equals_counting_every_phrase(spark, sample, set_bits):
    """Also without any proposal, and with a table that holds most bits."""
    rows = texts(1) + ODD
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, times int")
    found = collocations(docs, least=5, top=40, sample=sample, set_bits=set_bits).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, least=5, top=40)


def test_counts_repeated_rows_and_leaves_out_phrases_below_the_least_count(spark):
    rows = [("en", "one two")] * 30 + [("en", "three four")] * 29
    found = collocations(spark.createDataFrame(rows, "lang string, text string"), set_bits=1 << 15).collect()
    assert [tuple(row) for row in found] == [("en", 1, "one two", 30, 30, 30, 118, 1000000)]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string"), set_bits=1 << 15).count() == 0


def test_words_do_not_depend_on_where_they_stand():
    texts = pa.array(["one Two  three", None, "", "two.one\tTHREE", "one" * 5])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    words = WordSplitter(BLANKS, BREAKS).split(texts)
    assert words.row.tolist() == [0, 0, 0, 3, 3, 3, 4]
    assert words.hash[[0, 1, 2]].tolist() == words.hash[[4, 3, 5]].tolist()
    assert len(set(words.hash.tolist())) == 4
    assert words.piece[3] != words.piece[4] == words.piece[5]
    again = [value for block in blocks(batch.slice(3), "text") for value in WordSplitter(BLANKS, BREAKS).split(block["text"]).hash.tolist()]
    assert again == words.hash[3:].tolist()
