"""Quality rules, mixing and page text against plain Python."""

import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import main_text, mixing, quality_model, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    places = defaultdict(list)
    for at in range(len(words) - 4):
        places[tuple(words[at:at + 5])].append(at)
    covered = {at + n for found in places.values() if len(found) > 1 for at in found for n in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def odd_docs(make_docs):
    return make_docs([
        (1, "a b c d e f g h i j"), (2, "one two three four five " * 4), (3, "x\nx\n\n \nx y"), (4, ""), (5, None), (5, None),
        (None, "no id # * & <b> été\t\x0b\x0c\r |"), (6, "a b a b a b a b"), (7, "long " * 5000 + "\x1c \x85 \xa0"), (8, " lead\n")])


def test_counts_and_base_rules(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (None, 1)], "doc_id long, quality int")
    got = quality_rules.quality_verdicts(odd_docs, labels).collect()
    assert Counter((row.doc_id, *row[1:6]) for row in got) == Counter((row.doc_id, *counted(row.text)) for row in odd_docs.collect())
    for row in got:
        failed = row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        assert row.base_failed == failed
        assert row.kept == (not failed)  # too few labels for more rules
    kept = quality_rules.keep_good(odd_docs, labels)
    assert kept.columns == odd_docs.columns
    assert {row.doc_id for row in kept.collect()} == {row.doc_id for row in got if row.kept}


def test_allowed_errors_are_exact(spark):
    rate, doubt = 0.03, 0.01
    rows = spark.createDataFrame([(n,) for n in (1, 100, 151, 152, 400, 5000)], "n long")
    for n, most in rows.select("n", quality_rules.allowed_errors(F.col("n"), rate, doubt)).collect():
        below, want = 0.0, -1
        for k in range(n + 1):
            below += math.comb(n, k) * rate ** k * (1 - rate) ** (n - k) if n < 1000 else math.exp(
                math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log(1 - rate))
            if below > doubt:
                break
            want = k
        assert most == want


def test_cutoffs_reject_bad_documents_and_spare_good_ones(spark):
    # Made up: bad documents have many symbols, good ones few.
    rows = [("en", [5 + n % 3, 10, 0, 0, 25, 75], True) for n in range(6000)]
    rows += [("en", [60 + n % 20, 10, 0, 0, 25, 75], False) for n in range(300)]
    rows += [("de", [5, 10, 0, 0, 25, 75], True)] * 20
    judged = spark.createDataFrame(rows, "lang string, levels array<int>, good boolean")
    cutoffs = {row.language: row.cutoffs for row in quality_rules.rule_cutoffs(judged).collect()}
    assert set(cutoffs) == {"en"}
    assert 7 <= cutoffs["en"][0] < 60
    assert cutoffs["en"][1:] == [None] * 5


def test_few_hundred_labels_give_cutoffs(spark):
    # Made up: bad documents have many symbols or capitals, good ones few.
    rows = [(lang, [n % 3, 10, 0, 0, 25, 75], True) for lang, size in (("de", 300), ("fr", 90), ("es", 89)) for n in range(size)]
    rows += [(lang, levels, False) for lang in ("de", "fr", "es") for levels in ([20, 10, 0, 0, 25, 75], [0, 60, 0, 0, 25, 75])] * 20
    judged = spark.createDataFrame(rows, "lang string, levels array<int>, good boolean")
    cutoffs = {row.language: row.cutoffs for row in quality_rules.rule_cutoffs(judged).collect()}
    assert set(cutoffs) == {"de", "fr"}
    assert 2 <= cutoffs["de"][0] < 20 and 10 <= cutoffs["de"][1] < 60 and cutoffs["de"][2:] == [None] * 4
    assert 2 <= cutoffs["fr"][0] < 20 and cutoffs["fr"][1:] == [None] * 5


def test_all_rules_together_spare_good_documents(spark):
    # Made up: traits of good and bad documents are drawn alike, the worst case.
    draw = random.Random(8)
    rows = [(f"l{n % 40}", [draw.randint(0, 100) for _ in range(6)], n % 2000 < 1600) for n in range(20000)]
    judged = spark.createDataFrame(rows, "lang string, levels array<int>, good boolean")
    languages = [f"l{n}" for n in range(40)]
    for row in quality_rules.rule_cutoffs(judged, languages, worth=0.0).collect():
        accepted = math.prod((cutoff + 1) / 101 for cutoff in row.cutoffs if cutoff is not None)
        assert 1 - accepted <= 0.05


def test_mixture_has_its_weights(make_docs):
    docs = make_docs([(n, "text of a document", "en", "big" if n % 10 else ("small" if n % 20 else None)) for n in range(6000)])
    weights = {"small": 0.5, "absent": 0.1}
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.columns == [*docs.columns, "copy"]
    rows = mixed.collect()
    assert rows == mixing.mix_sources(docs, weights).collect()
    counts = Counter(row.source for row in rows)
    assert abs(counts["small"] / 3000 - 1) < 0.1
    assert abs((counts["big"] + counts[None]) / 2400 - 1) < 0.1
    copies = Counter(row.doc_id for row in rows)
    assert all(sorted(row.copy for row in rows if row.doc_id == doc_id) == [*range(1, copies[doc_id] + 1)] for doc_id in list(copies)[:20])
    drawn = np.array([copies.get(n, 0) for n in range(0, 6000) if n % 10 == 0 and n % 20])
    assert abs(drawn.var() / drawn.mean() - 1) < 0.3  # as for Poisson counts
    ids = [row.doc_id for row in rows]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.1


def test_large_rates_and_odd_rows(make_docs):
    docs = make_docs([(1, "x", "en", "tiny"), (2, "y" * 3000, "en", "big"), (3, None, "en", None), (None, "", "en", "empty")])
    rates = {row.listed: row.rate for row in mixing.repetition_rates(docs, {"tiny": 0.9, "empty": 0.05}).collect()}
    assert rates["tiny"] == pytest.approx(0.9 * 3001)
    copies = mixing.mix_sources(docs, {"tiny": 0.9, "empty": 0.05}).where("doc_id = 1").count()
    assert abs(copies - 2701) < 300
    assert mixing.mix_sources(make_docs([]), {"a": 1.0}).count() == 0
    with pytest.raises(ValueError):
        mixing.repetition_rates(docs, {"a": 0.7, "b": 0.7})


def test_page_text():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><nav><a>Home</a></nav>
    <div id="cookie-notice">We use cookies</div><article><header><h1>A &amp; B</h1></header><!-- c --><p>One<br>two <b>x</b>y
    <p>three<ul><li>l1<li>l2</ul><script>var t="</p>";</script><div class="ad">buy</div><form>mail</form>
    <table><tr><td>a<td>b</table><section class="comments"><article>first!</article></section></article><footer>&copy;</footer>"""
    assert main_text.page_text(html) == "A & B\nOne two xy\nthree\nl1\nl2\na b"
    assert main_text.page_text(None) == main_text.page_text("") == main_text.page_text("<nav>x</nav>") == ""
    assert main_text.page_text("plain <text") .startswith("plain")


def test_time_per_tag_does_not_grow_with_depth():
    html = "<div>a<b>" * 30_000 + "</i></p>" * 30_000
    started = time.process_time()
    assert main_text.page_text(html) == "\n".join("a" * 30_000)
    assert time.process_time() - started < 10


def test_few_pages_never_tell_a_frame(spark, monkeypatch):
    page = "<div class='top'><p>Same</p></div><div class='story'><p>Story {0}</p></div>"
    pages = spark.createDataFrame([(n, f"http://{host}.example/{n}", page.format(n)) for host, size in (("few", 3), ("many", 9), ("one", 1))
                                   for n in range(size)], "page_id long, url string, html string")
    for rows in (main_text.BROADCAST_ROWS, 0):
        monkeypatch.setattr(main_text, "BROADCAST_ROWS", rows)
        texts = {(row.url, row.text) for row in main_text.main_text(pages).collect()}
        assert texts == ({(f"http://few.example/{n}", f"Same\nStory {n}") for n in range(3)} | {("http://one.example/0", "Same\nStory 0")}
                         | {(f"http://many.example/{n}", f"Story {n}") for n in range(9)})
    assert main_text.main_text(pages.limit(0)).count() == 0


def test_frame_of_a_site_is_removed(spark):
    # Made-up pages that share a block without a telling name.
    page = "<div class='top'><p>Same on every page</p></div><div class='story'><p>Story {0} tells {0}</p></div>"
    rows = [(n, "http://a.example/%d" % n, page.format(n), "x") for n in range(30)]
    rows += [(90, None, None, "x"), (91, "http://b.example/", page.format(1), "x"), (91, "http://b.example/", page.format(1), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = main_text.main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    texts = Counter((row.page_id, row.text) for row in got.collect())
    assert texts == Counter([(n, f"Story {n} tells {n}") for n in range(30)] + [(90, "")]
                            + [(91, "Same on every page\nStory 1 tells 1")] * 2)


def test_copies_of_an_article_keep_their_text(spark):
    # Made-up pages: one article under changing menus, and a few others.
    page = "<html><body><nav>Menu {0}</nav><article><p>{1}</p></article></body></html>"
    rows = [(n, "http://a.example/%d" % n, page.format(n, "Copied" if n < 40 else f"Story {n}")) for n in range(44)]
    # A block that is the same on all pages but one, which has a text of its own there.
    block = "<div class='top'><p>{0}</p></div><div class='story'><p>Story {1}</p></div>"
    rows += [(n, "http://b.example/%d" % n, block.format("Own" if n == 100 else "Same", n)) for n in range(100, 140)]
    got = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {row.page_id: row.text for row in got.collect()} == (
        {n: "Copied" if n < 40 else f"Story {n}" for n in range(44)} | {n: f"Story {n}" for n in range(101, 140)} | {100: "Own\nStory 100"})


def test_classifier_on_held_out_documents(spark, make_docs):
    # Made up: bad documents shout.
    text = lambda n: ("WIN BIG!! NOW!! %d" if n % 4 == 0 else "a quiet text about number %d.") % n
    docs = make_docs([*((n, text(n) * 5) for n in range(600)), (None, "a quiet text."), (601, None)])
    labels = spark.createDataFrame([(n, int(n % 4 != 0)) for n in range(300)], "doc_id long, quality int")
    scored = {row.doc_id: row for row in quality_model.score_quality(docs, labels).collect()}
    assert len(scored) == 602
    right = sum(scored[n].kept == (n % 4 != 0) for n in range(300, 600))
    assert right >= 291
    unlearned = quality_model.score_quality(docs, labels.where("quality = 1")).collect()
    assert all(row.quality is None and row.kept for row in unlearned)
    assert quality_model.score_quality(docs.limit(0), labels).count() == 0


def test_views_teach_the_surest_documents_of_every_source(spark):
    # Made up: the more exclamation marks, the surer the text view is that a document is bad.
    rows = [(n, "!" * (n % 50) + "a" * 50, "rare" if n < 4 else "frequent", "en") for n in range(400)]
    rows += [rows[49], (None, "!" * 60, "rare", "en"), (400, None, None, None), (401, "", "rare", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(5)
    weights = quality_model.text_features("a" * 9) - quality_model.text_features("!" * 9)
    views = [quality_model.Classifier(weights * 20, 0.0), quality_model.Classifier(np.zeros(quality_model.METADATA_FEATURES), 0.0)]
    seen = {99, 149}
    got = quality_model.surest_documents(docs, views, [set(), seen], (2, 3))
    want = defaultdict(list)
    for number, text, source, lang in set(rows):
        odds = float(views[0].log_odds(quality_model.text_features(text)))
        if number is not None and number not in seen and abs(odds) > math.log(19):
            want[int(quality_model.part_of_source([source])[0]), odds > 0].append((-abs(odds), number))
    want = {number for (_, good), found in want.items() for _, number in sorted(found)[:3 if good else 2]}
    assert set(got["view"]) == {1} and sorted(got["doc_id"]) == sorted(want)
    assert quality_model.surest_documents(docs.limit(0), views, [set(), seen], (2, 3)).empty
