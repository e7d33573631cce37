import math
import random
import re
from collections import Counter, defaultdict

import pytest

from vigil.llm.language_model import discounts, score_texts, train_language_model

ODD = [None, "", "   \n", "x " * 3000, "ü" * 20000, "New\tnew\x1c NEW", "a a a a"]


def tokens_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^ \t-\r]+", lowered) + [None]


class Textbook:
    """The same smoothing straight from its definition, on dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokens_of(text))
        grams = Counter(gram for text in texts for gram in self.grams(text))
        self.levels = {order: grams}
        for length in range(order - 1, 0, -1):
            grams = Counter(gram[1:] for gram in grams)
            self.levels[length] = grams
        self.off, self.after = {}, {}
        for length, grams in self.levels.items():
            times = Counter(grams.values())
            self.off[length] = discounts(*(times[n] for n in range(1, 5)))
            self.after[length] = defaultdict(list)
            for gram, count in grams.items():
                self.after[length][gram[:-1]].append(count)

    def grams(self, text):
        tokens = [0] * (self.order - 1) + tokens_of(text)
        return [tuple(tokens[at:at + self.order]) for at in range(len(tokens) - self.order + 1)]

    def chance(self, gram):
        if not gram:
            return 1 / (len(self.words) + 1)
        shorter = self.chance(gram[1:])
        counts = self.after[len(gram)].get(gram[:-1])
        if not counts:
            return shorter
        off, count = self.off[len(gram)], self.levels[len(gram)][gram]
        return (count - off[min(count, 3)] + sum(off[min(n, 3)] for n in counts) * shorter) / sum(counts)

    def score(self, text):
        return sum(math.log10(self.chance(gram)) for gram in self.grams(text))


def sentences(seed, count):
    """Invented texts whose words depend on the word before."""
    draw = random.Random(seed)
    out = []
    for _ in range(count):
        word, text = 0, []
        for _ in range(draw.randrange(30)):
            word = (word * 7 + draw.choice([1, 1, 1, 2, 5, draw.randrange(60)])) % 60
            text.append(draw.choice(["w", "W"]) + str(word))
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_the_definition(spark, make_docs, scratch_dir, order):
    learned, others = sentences(1, 120) + ODD, sentences(2, 20) + ODD + ["never seen", "w1 unseen w1"]
    model = train_language_model(make_docs(list(enumerate(learned))), scratch_dir, order)
    book = Textbook(learned, order)
    assert (model.tokens, model.vocabulary) == (book.words.total(), len(book.words))
    for row in score_texts(make_docs(list(enumerate(others))), model).collect():
        tokens = tokens_of(others[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(token in book.words for token in tokens))
        assert row.train_tokens == book.words.total()
        assert row.base_score == pytest.approx(sum(math.log10(
            (book.words[token] + 0.5) / (book.words.total() + 0.5 * (len(book.words) + 1))) for token in tokens))
        assert row.score == pytest.approx(book.score(others[row.doc_id]))


def test_chances_of_all_words_add_up_to_one():
    book = Textbook(sentences(3, 80), 3)
    for before in [(0, 0), (0, "w1"), ("w1", "w8"), ("x", "w8"), ("x", "x")]:
        assert sum(book.chance((*before, word)) for word in [*book.words, "unseen"]) == pytest.approx(1)


def test_longer_context_helps_on_texts_it_has_not_seen(spark, make_docs, scratch_dir):
    learned, others = make_docs(list(enumerate(sentences(4, 300)))), make_docs(list(enumerate(sentences(5, 50))))
    totals = [score_texts(others, train_language_model(learned, f"{scratch_dir}/{order}", order)).groupBy().sum("score", "base_score").first()
              for order in (1, 2)]
    assert totals[1][0] > 0.8 * totals[0][0] and totals[1][0] > 0.8 * totals[1][1]


def test_knows_nothing_without_texts(spark, make_docs, scratch_dir):
    model = train_language_model(make_docs([]), scratch_dir)
    assert [tuple(row) for row in score_texts(make_docs([(None, "a b"), (None, "a b")]), model).collect()] == [(None, 3, 0, 0, 0.0, 0.0)] * 2
    assert score_texts(make_docs([]), model).count() == 0


def test_needs_a_mounted_folder(spark, make_docs):
    with pytest.raises(ValueError, match="mounted"):
        train_language_model(make_docs([(1, "a")]), "hdfs://cluster/model")
