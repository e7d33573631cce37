"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Counts lie in files of sorted hashes in a shared folder, which the workers map into
memory, so a worker holds no more of them than it looks at.

Shorter n-grams count by how many different words come before them.  The first pass
counts the longest n-grams.  In every further pass, an occurrence is worth its value
in the pass before, divided by what its n-gram came to there: all occurrences of one
longer n-gram then add up to one, and the sum is the number of different ones.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vigil.llm.words import WordSplitter, blocks, joined

# Bytes of text whose n-grams go into one file.
_TEXT_PER_FILE = 32 << 20

# Different hashes that a task sums up before it passes them on.
_KEYS_IN_MEMORY = 2_000_000

# Hashes of what stands before and after each text.
_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


class Tokens(NamedTuple):
    """Tokens of a block of texts: the words of each and one end.  ``back[k]`` has the
    token k places before each, or the start; ``first`` is where each text begins."""

    back: list[np.ndarray]
    first: np.ndarray

    def grams(self, length: int) -> tuple[np.ndarray | None, np.ndarray]:
        """Hashes of the words before each token in its n-gram, and of the n-gram."""
        before, gram = None, self.back[length - 1]
        for token in reversed(self.back[:length - 1]):
            before, gram = gram, joined(gram, token)
        return before, gram


def _tokens(splitter: WordSplitter, texts: pa.Array, order: int) -> Tokens:
    words = splitter.split(texts)
    sizes = np.bincount(words.row, minlength=len(texts)) + 1
    first = np.cumsum(sizes) - sizes
    token = np.full(int(sizes.sum()), _END)
    token[np.arange(len(words.row)) + words.row] = words.hash
    place = np.arange(len(token)) - np.repeat(first, sizes)
    back = [token] + [np.where(place >= k, np.roll(token, k), _START) for k in range(1, order)]
    return Tokens(back, first)


class HashTable:
    """Values of hashes, in ``1 << bits`` files by the first bits of the hash."""

    def __init__(self, folder: str, bits: int):
        self.folder, self.bits, self.files = folder, bits, {}

    def _file(self, number: int) -> tuple[np.ndarray, np.ndarray] | None:
        if number not in self.files:
            path = os.path.join(self.folder, str(number))
            self.files[number] = tuple(
                np.load(f"{path}.{part}.npy", mmap_mode="r") for part in ("keys", "values")) if os.path.exists(f"{path}.keys.npy") else None
        return self.files[number]

    def find(self, hashes: np.ndarray, columns: int = 1) -> np.ndarray:
        """One row of values for each of ``hashes``, zeros where there is none."""
        wanted, places = np.unique(hashes, return_inverse=True)
        found = np.zeros((len(wanted), columns))
        numbers = _file_numbers(wanted, self.bits)
        for number in np.unique(numbers).tolist():
            if (file := self._file(number)) is not None:
                keys, values = file
                low, high = np.searchsorted(numbers, [number, number + 1])
                at = np.minimum(np.searchsorted(keys, wanted[low:high]), len(keys) - 1)
                hit = keys[at] == wanted[low:high]
                found[low:high][hit] = values[at[hit]]
        return found[places]


def _file_numbers(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)


def _summed(hashes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``hashes`` in order, and the sums of their rows of ``values``."""
    keys, places = np.unique(hashes, return_inverse=True)
    return keys, np.stack([np.bincount(places, column, len(keys)) for column in values.T], axis=1)


class _Sums:
    """Sums up values for several tables until there are many different hashes."""

    def __init__(self, bits: int):
        self.bits, self.parts = bits, {}

    def add(self, table: str, hashes: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = self.parts.setdefault(table, [])
        parts.append(_summed(hashes, values))
        if sum(len(keys) for keys, _ in parts) > _KEYS_IN_MEMORY:
            yield from self.rest(table)

    def rest(self, *tables: str) -> Iterator[pa.RecordBatch]:
        for table in tables or list(self.parts):
            if parts := self.parts.pop(table, None):
                yield _rows(table, *_summed(*(np.concatenate(part) for part in zip(*parts))), self.bits)


def _rows(table: str, keys: np.ndarray, sums: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sums for ``table``, one row for each file that they belong to."""
    files, starts = np.unique(_file_numbers(keys, bits), return_index=True)
    ends = [*starts[1:].tolist(), len(keys)]
    return pa.RecordBatch.from_arrays([
        pa.array([table] * len(files), pa.string()), pa.array(files),
        pa.array([keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        pa.array([sums[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["table", "file", "keys", "sums"])


def _store(sums: DataFrame, folder: str) -> dict[str, np.ndarray]:
    """Write ``sums`` (table, file, keys, sums) below ``folder``.  Returns for each
    table how many hashes have the value 1, 2, 3 and 4, how many there are, and the sum
    of all values, going by the first column."""

    def write(group: pa.Table) -> pa.Table:
        table, file = group["table"][0].as_py(), group["file"][0].as_py()
        hashes = np.concatenate([np.frombuffer(part, np.uint64) for part in group["keys"].to_pylist()])
        values = np.concatenate([np.frombuffer(part) for part in group["sums"].to_pylist()])
        keys, values = _summed(hashes, values.reshape(len(hashes), -1))
        values = np.rint(values)
        os.makedirs(os.path.join(folder, table), exist_ok=True)
        # Counts of words are reported, all others only make probabilities.
        for part, content in (("values", values if table == "words" else values.astype(np.float32)), ("keys", keys)):
            path = os.path.join(folder, table, f"{file}.{part}.npy")
            # A task may run twice: files appear whole, and both runs write the same.
            own = f"{path}.{uuid.uuid4().hex}"
            with open(own, "wb") as out:
                np.save(out, content)
            os.replace(own, path)
        first = values[:, 0]
        facts = [*((first == n).sum() for n in range(1, 5)), len(first), first.sum()]
        return pa.table({"table": [table], "facts": [[float(fact) for fact in facts]]})

    stored = sums.groupBy("table", "file").applyInArrow(write, "table string, facts array<double>")
    totals = stored.groupBy("table").agg(F.array(*(F.sum(F.get("facts", F.lit(n))) for n in range(6))).alias("facts"))
    return {table: np.array(facts) for table, facts in totals.collect()}


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, given how many n-grams have
    the counts 1 to 4; half, one and one and a half where these are too few to tell."""
    if min(n1, n2, n3) > 0:
        share = n1 / (n1 + 2 * n2)
        found = np.array([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3])
        if (found[1:] > 0).all() and (found <= np.arange(4)).all():
            return found
    return np.array([0, 0.5, 1, 1.5])


class LanguageModel(NamedTuple):
    """A trained model: where its files are, and its figures for all texts."""

    folder: str
    bits: int
    order: int
    facts: dict[str, np.ndarray]

    @property
    def tokens(self) -> int:
        """Tokens of all texts it has learned from."""
        return int(self.facts["words"][5]) if "words" in self.facts else 0

    @property
    def vocabulary(self) -> int:
        return int(self.facts["words"][4]) if "words" in self.facts else 0


class _Reader:
    def __init__(self, model: LanguageModel):
        self.model = model
        self.tables = {name: HashTable(os.path.join(model.folder, name), model.bits) for name in model.facts}
        self.splitter = WordSplitter()
        self.discounts = {n: discounts(*model.facts[f"grams{n}"][:4]) for n in range(1, model.order + 1) if f"grams{n}" in model.facts}

    def find(self, table: str, hashes: np.ndarray, columns: int = 1) -> np.ndarray:
        return self.tables[table].find(hashes, columns) if table in self.tables else np.zeros((len(hashes), columns))

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Of each token after the words before it.  A word that no text had shares
        what is left over with all others."""
        model = self.model
        chance = np.full(len(tokens.back[0]), 1 / (model.vocabulary + 1))
        for length in range(1, model.order + 1):
            if length not in self.discounts:
                break
            before, gram = tokens.grams(length)
            count = self.find(f"grams{length}", gram)[:, 0]
            if before is None:
                n1, n2, _, _, size, total = model.facts["grams1"]
                after = np.broadcast_to([total, n1, n2, size - n1 - n2], (len(gram), 4))
            else:
                after = self.find(f"before{length}", before, 4)
            off = self.discounts[length]
            total = np.maximum(after[:, 0], 1)
            seen = (count - off[np.minimum(count, 3).astype(int)]) / total
            chance = np.where(after[:, 0] > 0, seen + after[:, 1:] @ off[1:] / total * chance, chance)
        return chance


def train_language_model(docs: DataFrame, folder: str, order: int = 2) -> LanguageModel:
    """Learn from all texts in ``docs`` (text) and write the model below ``folder``,
    which has to be mounted on every machine under the same path.

    A-Z count as lower case; words are divided by white space, and each text ends with
    a token of its own.  Null texts are empty, repeated rows count each time, other
    columns are not read.  An empty table gives a model that knows no word.

    Of order 2, the files take up to 12 bytes for each different pair of words.
    """
    folder = folder.removeprefix("file://").removeprefix("file:")
    if "://" in folder:
        raise ValueError(f"workers map the files of the model, so its folder must be mounted: {folder}")
    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // _TEXT_PER_FILE).bit_length())
    model = LanguageModel(folder, bits, order, {})
    for length in range(order, 0, -1):
        model = model._replace(facts=model.facts | _store(texts.mapInArrow(
            _counter(model, length), "table string, file long, keys binary, sums binary"), folder))
    return model


def _counter(model: LanguageModel, length: int):
    """Counts n-grams of ``length``, all longer ones being in ``model``, and adds up
    what can come after the words before the last in those that are one longer."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, sums = _Reader(model), _Sums(model.bits)
        for block in (block for batch in batches for block in blocks(batch, "text")):
            tokens = _tokens(reader.splitter, block.column("text"), model.order)
            worth = np.ones(len(tokens.back[0]))
            for longer in range(model.order, length, -1):
                before, gram = tokens.grams(longer)
                times = reader.find(f"grams{longer}", gram)[:, 0]
                value, worth = worth, worth / times
            if length < model.order:
                after = np.stack([value, *(worth * chosen for chosen in (times == 1, times == 2, times > 2))], axis=1)
                yield from sums.add(f"before{length + 1}", before, after)
            yield from sums.add(f"grams{length}", tokens.grams(length)[1], worth[:, None])
            if length == 1:
                yield from sums.add("words", tokens.back[0], np.ones((len(worth), 1)))
        yield from sums.rest()

    return count


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_tokens, n_known (tokens that the model has
    seen), train_tokens (all that it has seen), base_score and score: log10 of the
    probability of the text by single words, with half a count added to each, and by the
    model.

    Null and empty texts have one token, their end.  Repeated rows and null ids keep
    their rows; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for block in (block for batch in batches for block in blocks(batch, "text")):
            tokens = _tokens(reader.splitter, block.column("text"), model.order)
            count = reader.find("words", tokens.back[0])[:, 0]
            base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
            sums = [np.add.reduceat(values, tokens.first) for values in (
                np.ones(len(count), np.int64), (count > 0).astype(np.int64), base, np.log10(reader.probabilities(tokens)))]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *map(pa.array, sums)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return (docs.select("doc_id", "text")
            .mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))
