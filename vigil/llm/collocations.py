"""Phrases whose words belong together, found from a sample and checked on all texts.

A sample proposes the phrases that are probably frequent.  One pass over all texts
then counts these and their border: every phrase that the sample has not proposed,
but whose parts without the last and without the first word it has.  If a phrase of
the border turns out to be frequent, longer phrases around it were not counted yet,
and another pass counts those, until nothing new is frequent.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, Window

from vigil.llm.hash_sets import SET_BITS, hash_set, in_set
from vigil.llm.words import WordSplitter, blocks, joined, mixed
from vigil.session import reliable_checkpoint

BLANKS = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"


def _language_seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class _Block:
    """The phrases in a block of texts (lang, text), by the word they start with."""

    def __init__(self, splitter: WordSplitter, block: pa.RecordBatch):
        self.words = splitter.split(block.column("text"))
        langs = pc.dictionary_encode(block.column("lang"))
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[self.words.row]
        seeds = np.array([_language_seed(name) for name in self.langs.to_pylist()], np.uint64)
        self.word = mixed(self.words.hash ^ seeds[self.lang])

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, whether the words are in one piece of text, hashes) by length."""
        phrase = self.word
        for length in range(1, min(longest, len(phrase)) + 1):
            if length > 1:
                phrase = joined(phrase[:-1], self.word[length - 1:])
            yield length, self.words.piece[:len(phrase)] == self.words.piece[length - 1:], phrase

    def texts(self, first: np.ndarray, length: int) -> list[bytes]:
        """The phrases of ``length`` words from each word in ``first`` on, with single
        spaces."""
        content = self.words.text.tobytes()
        sizes = np.concatenate([[0], np.cumsum(self.words.end - self.words.start)])
        start, end = self.words.start[first], self.words.end[first + length - 1]
        phrases = [content[a:b] for a, b in zip(start.tolist(), end.tolist())]
        for at in np.flatnonzero(end - start != sizes[first + length] - sizes[first] + length - 1).tolist():
            phrases[at] = re.sub(b" +", b" ", phrases[at])
        return phrases


def _counted_hashes(docs: DataFrame, longest: int, before: np.ndarray | None = None, now: np.ndarray | None = None) -> DataFrame:
    """(hash, length, times) of the phrases of ``docs`` (lang, text) that have both
    parts in the set ``now``, but not both in ``before``.  Without ``before``,
    words are counted too; without ``now``, everything is."""
    shared = docs.sparkSession.sparkContext.broadcast((before, now))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, now = shared.value
        splitter = WordSplitter(BLANKS, BREAKS)
        for block in (block for batch in batches for block in blocks(batch, "text")):
            part = None
            for length, wanted, hashes in _Block(splitter, block).phrases(longest):
                if length == 1:
                    wanted = wanted & (before is None)
                else:
                    if now is not None:
                        known = in_set(part, now)
                        wanted &= known[:-1] & known[1:]
                    if before is not None:
                        counted = in_set(part, before)
                        wanted &= ~(counted[:-1] & counted[1:])
                part = hashes
                found, times = np.unique(hashes[wanted], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(found), length, np.int32)), pa.array(times)], ["hash", "length", "times"])

    return docs.mapInArrow(count, "hash long, length int, times long").groupBy("hash", "length").agg(F.sum("times").alias("times"))


def _counted_phrases(docs: DataFrame, longest: int, chosen: np.ndarray) -> DataFrame:
    """(lang, phrase, times) of the phrases of ``docs`` (lang, text) in the phrase set
    ``chosen``, and of the phrase without a word, which stands for all words."""
    shared = docs.sparkSession.sparkContext.broadcast(chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, splitter = shared.value, WordSplitter(BLANKS, BREAKS)
        names = ["lang", "phrase", "times"]
        for block in (block for batch in batches for block in blocks(batch, "text")):
            block = _Block(splitter, block)
            yield pa.RecordBatch.from_arrays([block.langs, pa.array([""] * len(block.langs)), pa.array(
                np.bincount(block.lang, minlength=len(block.langs)))], names)
            for length, wanted, hashes in block.phrases(longest):
                places = np.flatnonzero(wanted & in_set(hashes, chosen))
                _, first, times = np.unique(hashes[places], return_index=True, return_counts=True)
                places = places[first]
                yield pa.RecordBatch.from_arrays([block.langs.take(pa.array(block.lang[places])), pa.array(
                    block.texts(places, length), pa.binary()).cast(pa.string()), pa.array(times)], names)

    return docs.mapInArrow(count, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, sample: float = 0.2,
                     set_bits: int = SET_BITS) -> DataFrame:
    """(lang, phrase, times) of every phrase of up to ``longest`` words that the texts
    of a language in ``docs`` (lang, text) have ``least`` times or more, and of the
    phrase without a word, which stands for all words.

    ``sample`` is the share of documents that propose phrases.  It decides how many
    passes are needed, never what is found.  Phrases are counted by their hashes, and
    those that may be frequent once more by their words, so that equal hashes do no
    harm.  What is sent to every task are tables of ``set_bits`` bits (a power of two,
    32,768 at least).
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    # Half of what a frequent phrase has in the sample on average: few stay below.
    proposed = _counted_hashes(docs.sample(sample, seed=11), longest - 1).where(F.col("times") >= max(2, sample * least / 2))
    before, now, frequent = None, hash_set(proposed, set_bits), np.zeros(set_bits // 8, np.uint8)
    while True:
        found = reliable_checkpoint(_counted_hashes(docs, longest, before, now).where(F.col("times") >= least))
        frequent |= hash_set(found, set_bits)
        before, now = now, now | hash_set(found.where(F.col("length") < longest), set_bits)
        if (before == now).all():
            break
    return _counted_phrases(docs, longest, frequent).where((F.col("times") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, covered: int = 80,
                 sample: float = 0.2, set_bits: int = SET_BITS) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text) whose words occur
    together rather than apart: lang, rank, phrase, a, l, r, n, score.

    Candidates have two to ``longest`` words and occur ``least`` times or more within
    pieces of text between punctuation marks or line ends.  ``a`` is how often the
    phrase occurs, ``l`` and ``r`` how often its two halves do at the cut where they
    are bound least, ``n`` the number of words in the language, and ``score`` is two
    million times a / (l + r), rounded down.  A phrase inside a longer candidate
    that has at least ``covered`` percent of its occurrences is left out.  Ties go to
    the more frequent phrase, then by its bytes.

    A-Z count as lower case.  A null language is ``und``, a null text empty; repeated
    rows count each time, other columns are not read, and an empty table gives an
    empty result.
    """
    found = reliable_checkpoint(frequent_phrases(docs, longest, least, sample, set_bits))
    counts = found.where("phrase <> ''")
    words = F.split("phrase", " ")
    candidates = counts.where("phrase like '% %'").select("lang", "phrase", F.col("times").alias("a"), words.alias("words"))

    def part(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    size = F.size("words")
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, size - k).alias("right")))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for name, times in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(name), F.col("times").alias(times)), ["lang", name])
    # Decimals hold products that a long can't.
    score = F.expr("2000000 * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    weakest = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest")).select("lang", "phrase", "a", "weakest.*"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda first: part(first, length))))
    longer = (candidates.where(size > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.expr(f"longer is null or 100 * cast(longer as decimal(19,0)) < {covered} * cast(a as decimal(19,0))"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = found.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
