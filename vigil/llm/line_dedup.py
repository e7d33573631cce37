"""Removing repeated lines, also those that differ in a few characters or words.

Two lines within k edits of each other, cut into k + 1 segments, share at least
one whole segment at nearly the same place.  For changed words the allowance grows
with the line, and segments would become too many.  A changed word touches three
runs of three words at most, so with the runs of each line in one fixed order, two
lines within k words of each other share one of their first 3k + 1.

Every line therefore offers a few hashed keys, and only lines that offer an equal
one are compared: first by 64 marks that say how much differs at least, then word by
word or character by character.  The text is read once for the keys, and each key
takes 22 bytes, however many lines share it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vigil.llm.components import connected_components
from vigil.llm.words import Words, WordSplitter, blocks, joined, mixed
from vigil.session import reliable_checkpoint

# Lines with a common key from which on they are compared one with all others,
# instead of many pairs at a time.
CROWD = 512

# Words in a run, and words of a line for each that may differ besides the first.
_RUN = 3
_WORDS_PER_CHANGE = 20

# Rows of a few numbers each that may be sent to every task.
BROADCAST_ROWS = 500_000

# Keys are dealt into so many buckets, each of which is worked on as a whole.
_BUCKETS = 1024

# Offers that a task puts together before it deals them into buckets.
_OFFERS_AT_ONCE = 1 << 20

# The size of a line is the number of its words or characters, up to 65,535.
_OFFER = np.dtype([("key", "<u4"), ("size", "<u2"), ("id", "<i8"), ("marks", "<u8")])


def within_edits(a: Sequence[str], b: Sequence[str], edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and replacements turn a into b,
    both being texts or lists of words.

    Most pairs are settled by what differs place by place, or by what one has and the
    other lacks, as an edit takes one member away and adds one at most.  For the rest,
    for each number of edits and each shift of b against a, only the furthest place in
    a that can be reached matters, so equal parts are passed over once."""
    if len(a) > len(b):
        a, b = b, a
    size, gap = len(a), len(b) - len(a)
    if not gap and sum(map(ne, a, b)) <= edits:
        return True
    if gap > edits or len(set(b).difference(a)) > edits or len(set(a).difference(b)) > edits:
        return False
    reached: dict[int, int] = {}
    for used in range(edits + 1):
        left, now = edits - used, {}
        for shift in range(max(-used, gap - left), min(used, gap + left) + 1):
            at = max(reached.get(shift, -2) + 1, reached.get(shift - 1, -1), reached.get(shift + 1, -2) + 1) if used else 0
            end = min(size, len(b) - shift)
            at = min(at, end)
            while at < end and a[at] == b[at + shift]:
                at += 1
            if shift == gap and at == size:
                return True
            now[shift] = at
        reached = now
    return False


def _only(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` is in ``wanted``, which goes to every task if a
    count shows that it is short."""
    wanted = wanted.select(column)
    return rows.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted, column, "left_semi")


def changed_words(words: int) -> int:
    """How many words may differ in a line of so many: one, and another for every
    _WORDS_PER_CHANGE.  In shorter lines than two runs, one word is too much."""
    return 1 + words // _WORDS_PER_CHANGE if words >= 2 * _RUN else 0


def _marks(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each of ``rows`` lines, 64 bits that say whether the ``values`` that turn a
    bit are odd in number.  ``row`` is the line of each value, in order."""
    marks = np.zeros(rows, np.uint64)
    if len(row):
        starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        marks[row[starts]] = np.bitwise_xor.reduceat(np.uint64(1) << (values & np.uint64(63)), starts)
    return marks


def _offers(row: np.ndarray, key: np.ndarray, ids: np.ndarray, sizes: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key and what is dealt into it."""
    offers = np.empty(len(row), _OFFER)
    offers["key"], offers["size"] = key >> np.uint64(32), np.minimum(sizes, 65535)[row]
    offers["id"], offers["marks"] = ids[row], marks[row]
    return (key & np.uint64(_BUCKETS - 1)).astype(np.int16), offers


def _word_offers(words: Words, sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offers of word runs, by which lines with a few other words are found."""
    whole = words.row[:1 - _RUN] == words.row[_RUN - 1:]
    whole &= sizes[words.row[:1 - _RUN]] >= 2 * _RUN
    run = words.hash[:1 - _RUN]
    for n in range(1, _RUN):
        run = joined(run, words.hash[n:len(words.hash) + n + 1 - _RUN])
    # A block has less than 2 ** 24 lines; the other 40 bits put runs in order.
    runs = np.sort(words.row[:1 - _RUN][whole].astype(np.uint64) << np.uint64(40) | run[whole] >> np.uint64(24))
    runs = runs[np.append(True, runs[1:] != runs[:-1])[:len(runs)]]
    row = (runs >> np.uint64(40)).astype(np.int64)
    counts = np.bincount(row, minlength=len(sizes))
    place = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
    wanted = place <= (_RUN * (1 + sizes // _WORDS_PER_CHANGE))[row]
    key = mixed(runs[wanted] & np.uint64((1 << 40) - 1))
    return _offers(row[wanted], key, ids, sizes, _marks(words.hash, words.row, len(sizes)))


def _characters(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all ``lines`` as numbers, and where each line starts and the
    last one ends."""
    _, ends, data = lines.cast(pa.large_string()).buffers()
    ends = np.frombuffer(ends, np.int64)[:len(lines) + 1]
    text = np.frombuffer(data or b"", np.uint8)[:ends[-1]]
    first = text & 0xC0 != 0x80
    starts = np.flatnonzero(first)
    width, codes = np.diff(starts, append=len(text)), text[starts].astype(np.uint64)
    for n in range(1, 4):
        more = np.flatnonzero(width > n)
        codes[more] |= text[starts[more] + n].astype(np.uint64) << np.uint64(8 * n)
    return codes, np.append(0, np.cumsum(first))[ends]


def _segment_offers(lines: pa.Array, ids: np.ndarray, edits: int, splitter: WordSplitter) -> tuple[np.ndarray, np.ndarray]:
    """Offers of segments, by which lines with a few other characters are found: by
    lines of the same length and longer ones, and can find shorter ones."""
    codes, edges = _characters(lines)
    codes = mixed(codes + np.uint64(1))
    low, sizes = edges[:-1], np.diff(edges)
    powers, inverse = splitter.powers_up_to(len(codes) + 1)
    sums = np.append(np.uint64(0), np.cumsum(codes * powers[:len(codes)], dtype=np.uint64))
    row = np.repeat(np.arange(len(sizes)), sizes)
    whole = row[:-2] == row[2:]
    marks = _marks(joined(joined(codes[:-2], codes[1:-1]), codes[2:])[whole], row[:-2][whole], len(sizes))
    parts, keys = edits + 1, []
    for shorter in range(edits + 1):
        size = np.maximum(sizes - shorter, 0)
        for part in range(parts):
            # The last segments take the characters that are left over.
            start = size // parts * part + np.maximum(size % parts + part - parts, 0)
            for shift in range(max(-part, shorter - (edits - part)), min(part, shorter + (edits - part)) + 1):
                begin = low + np.clip(start + shift, 0, sizes)
                end = np.minimum(begin + (size + part) // parts, edges[1:])
                segment = (sums[end] - sums[begin]) * inverse[begin]
                keys.append(joined(mixed(segment), (size * parts + part).astype(np.uint64)))
    return _offers(np.tile(np.arange(len(sizes)), len(keys)), np.concatenate(keys), ids, sizes, marks)


def _dealt(edits: int, most_words: float, by_words: bool):
    """Reads lines (id, line) and deals their offers into buckets."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, found = WordSplitter(), {False: [], True: []}

        def put_out(edited: bool) -> pa.RecordBatch:
            bucket, offers = (np.concatenate(part) for part in zip(*found[edited]))
            found[edited].clear()
            data = offers[np.argsort(bucket, kind="stable")].tobytes()
            counts = np.bincount(bucket, minlength=_BUCKETS)
            ends = (np.append(0, np.cumsum(counts)) * _OFFER.itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), _BUCKETS, [None, pa.py_buffer(ends), pa.py_buffer(data)])
            rows = pa.RecordBatch.from_pydict(
                {"edited": pa.array(np.full(_BUCKETS, edited)), "bucket": pa.array(np.arange(_BUCKETS, dtype=np.int32)), "offers": packed})
            return rows.filter(pa.array(counts > 0))

        for block in (block for batch in batches for block in blocks(batch, "line")):
            words, ids = splitter.split(block.column("line")), block.column("id").to_numpy()
            sizes = np.bincount(words.row, minlength=block.num_rows)
            if by_words and len(words.row) >= _RUN:
                found[False].append(_word_offers(words, sizes, ids))
            few = np.flatnonzero(sizes <= most_words)
            if len(few):
                found[True].append(_segment_offers(block.column("line").take(pa.array(few)), ids[few], edits, splitter))
            for edited, parts in found.items():
                if sum(len(part[0]) for part in parts) >= _OFFERS_AT_ONCE:
                    yield put_out(edited)
        for edited, parts in found.items():
            if parts:
                yield put_out(edited)

    return deal


def _differ_little(one: np.ndarray, others: np.ndarray, edits: int | None) -> np.ndarray:
    """Whether the marks of ``one`` and ``others``, none of them shorter, allow that
    they are within ``edits`` edits, or with None within a few words.

    A changed word takes one mark away and sets another at most, a changed character
    does so for the three runs of three characters that it is in."""
    allowed = 1 + one["size"].astype(np.int64) // _WORDS_PER_CHANGE if edits is None else edits
    turned = np.bitwise_count(one["marks"] ^ others["marks"])
    return (turned <= allowed * (2 if edits is None else 6)) & (others["size"].astype(np.int64) - one["size"] <= allowed)


def _connected(offers: np.ndarray, edits: int | None) -> np.ndarray:
    """A number for each of ``offers`` (in the order of key and size), equal for those
    with the same key that may be alike, directly or over others."""
    group = np.arange(len(offers))
    starts = np.flatnonzero(np.append(True, offers["key"][1:] != offers["key"][:-1]))
    counts = np.diff(starts, append=len(offers))
    for start, count in zip(starts[counts > CROWD].tolist(), counts[counts > CROWD].tolist()):
        left = np.arange(start, start + count)
        while len(left):
            first, left, reached = left[0], left[1:], [left[0]]
            while reached and len(left):
                one, split = offers[reached[-1]], np.searchsorted(left, reached.pop())
                # The allowance is that of the shorter line.
                near = np.append(_differ_little(offers[left[:split]], one, edits), _differ_little(one, offers[left[split:]], edits))
                group[left[near]] = first
                reached += left[near].tolist()
                left = left[~near]
    low, pairs = np.flatnonzero(np.repeat(counts <= CROWD, counts)), []
    for step in range(1, CROWD):
        low = low[low < len(offers) - step]
        low = low[offers["key"][low] == offers["key"][low + step]]
        if not len(low):
            break
        near = low[_differ_little(offers[low], offers[low + step], edits)]
        pairs.append((near, near + step))
    if pairs:
        a, b = (np.concatenate(part) for part in zip(*pairs))
        while (group[a] != group[b]).any():
            least = np.minimum(group[a], group[b])
            np.minimum.at(group, a, least)
            np.minimum.at(group, b, least)
    return group


def _alike(edits: int):
    """Of the offers in a bucket, (lead, edited, id, size, marks) of lines that may be
    alike.  A set of lines goes by its smallest id: lines that are alike share most of
    their keys, and sets with the same lead can be compared as one."""
    def find(bucket: pa.Table) -> pa.Table:
        edited = bucket.column("edited")[0].as_py()
        offers = np.frombuffer(b"".join(bucket.column("offers").to_pylist()), _OFFER)
        # Most keys are offered once: they go before the rest is put in order.
        keys = np.sort(offers["key"].astype(np.uint64) << np.uint64(32) | np.arange(len(offers), dtype=np.uint64))
        same = keys[1:] >> np.uint64(32) == keys[:-1] >> np.uint64(32)
        offers = offers[keys[np.append(same, False) | np.append(False, same)] & np.uint64((1 << 32) - 1)]
        place = offers["key"].astype(np.uint64) << np.uint64(16) | offers["size"]
        order = np.lexsort((offers["id"], place))
        offers, place = offers[order], place[order]
        new = np.ones(len(offers), bool)
        new[1:] = (place[1:] != place[:-1]) | (offers["id"][1:] != offers["id"][:-1])
        offers = offers[new]
        group = _connected(offers, edits if edited else None) if len(offers) else np.zeros(0, np.int64)
        size = np.bincount(group, minlength=1)
        order = np.argsort(group, kind="stable")
        order = order[size[group[order]] > 1]
        offers, group = offers[order], group[order]
        lead = np.zeros(0, np.int64)
        if len(offers):
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            lead = np.repeat(np.minimum.reduceat(offers["id"], starts), np.diff(starts, append=len(offers)))
        return pa.table({"lead": lead, "edited": np.full(len(offers), edited), "id": offers["id"],
                         "size": offers["size"].astype(np.int32), "marks": offers["marks"].astype(np.int64)})

    return find


def _verified(edits: int):
    """Links between lines that are alike, enough to connect all that are."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, sets = [], batch.column("members")
            ends = sets.offsets.to_numpy() - sets.offsets[0].as_py()
            size, ids, marks, text = sets.flatten().flatten()
            order = np.lexsort((size.to_numpy(), np.repeat(np.arange(len(sets)), np.diff(ends))))
            about = np.empty(len(order), _OFFER)
            about["size"], about["id"], about["marks"] = size, ids, marks.to_numpy().view(np.uint64)
            about, texts = about[order], text.take(pa.array(order)).to_pylist()
            for edited, start, end in zip(batch.column("edited").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                lines, known = texts[start:end], about[start:end]
                if not edited:
                    lines = [re.findall(r"[^ \t-\r]+", line) for line in lines]
                group = np.arange(len(lines))
                for i, line in enumerate(lines[:-1]):
                    others = [1]
                    if len(lines) > 2:
                        others = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
                        others = others[_differ_little(known[i], known[others], edits if edited else None)].tolist()
                    for j in others:
                        if group[i] != group[j] and within_edits(line, lines[j], edits if edited else changed_words(len(line))):
                            links.append((known["id"][i], known["id"][j]))
                            group[group == group[j]] = group[i]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

    return compare


def _links(lines: DataFrame, edits: int, most_words: float, by_words: bool) -> DataFrame:
    """Links (a, b) between ``lines`` (id long, line string): by changed characters for
    those of ``most_words`` words at most, and by changed words if asked for."""
    dealt = lines.mapInArrow(_dealt(edits, most_words, by_words), "edited boolean, bucket int, offers binary")
    alike = reliable_checkpoint(
        dealt.groupBy("edited", "bucket").applyInArrow(_alike(edits), "lead long, edited boolean, id long, size int, marks long")
        .dropDuplicates(["lead", "edited", "id"]))
    texts = _only(lines, alike.select("id").distinct(), "id").dropDuplicates(["id"])
    return (alike.join(texts, "id").groupBy("lead", "edited").agg(F.collect_list(F.struct("size", "id", "marks", "line")).alias("members"))
            .select("edited", "members").mapInArrow(_verified(edits), "a long, b long"))


def line_links(lines: DataFrame, edits: int) -> DataFrame:
    """Links (a, b) that connect all lines (id long, line string) within ``edits``
    edits of each other."""
    return _links(lines, edits, float("inf"), False)


def word_links(lines: DataFrame) -> DataFrame:
    """Links (a, b) that connect all lines (id long, line string) that differ in no
    more words than changed_words allows for the shorter one."""
    return _links(lines, 0, -1, True)


def drop_repeated_lines(docs: DataFrame, edits: int = 1, min_chars: int = 24) -> DataFrame:
    """``docs`` (doc_id, text and others) without lines that an earlier document,
    or an earlier line of the same one, has already.

    Equal lines count as repeated whatever their length, and from ``min_chars``
    characters on also lines within ``edits`` edits or as many changed words as
    changed_words allows, directly or over other lines.
    Of such a group the line with the smallest doc_id and place stays.  Lines
    without a word always stay.  A document that loses all its lines with words
    goes; n_chars, if there is such a column, is brought up to date.

    Null and empty texts stay as they are.  Rows that are equal in doc_id and text
    are one document and keep the same lines; null ids come first.  Equal lines are
    recognised by a hash of 96 bits.
    """
    text_hash = F.xxhash64("text")
    lines = (docs.select("doc_id", text_hash.alias("text_hash"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
             .where(F.col("line").rlike("[^ \\t-\\r]")))
    keyed = lines.select(F.xxhash64("line").alias("id"), F.hash("line").alias("check"),
                         F.struct("doc_id", "text_hash", "line_no").alias("place"))
    long = lines.where(F.length("line") >= min_chars).select(F.xxhash64("line").alias("id"), "line")
    # An edit changes two words at most, where it splits or joins them: lines that may
    # differ in twice as many words as edits are found by their words.
    few_words = _WORDS_PER_CHANGE * (2 * edits - 1) + edits
    roots = connected_components(_links(long, edits, few_words, True))
    repeated = reliable_checkpoint(
        keyed.groupBy("id").count().join(roots.withColumnRenamed("node", "id"), "id", "left")
        .where("count > 1 or root is not null").select("id", "root"))
    # Lines that only share an id are told apart by their check.
    group = F.struct(F.coalesce("root", "id"), F.when(F.col("root").isNull(), F.col("check")).otherwise(0)).alias("group")
    found = reliable_checkpoint(
        keyed.join(F.broadcast(repeated) if repeated.count() <= BROADCAST_ROWS else repeated, "id").select(group, "place"))
    kept = found.groupBy("group").agg(F.min("place").alias("kept"), F.count("*").alias("times")).where("times > 1")
    gone = (found.join(kept, "group").where("place <> kept").groupBy("place.doc_id", "place.text_hash")
            .agg(F.collect_set("place.line_no").alias("__gone"))
            .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "__gone"))
    return _without_lines(docs, gone)


def _without_lines(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the lines numbered in ``gone`` (__id, __hash, __gone)."""
    lines = F.split("text", "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
    # Inside an array, the text is split once.
    text = F.transform(F.array(lines), lambda parts: F.array_join(F.transform(stay, lambda at: F.get(parts, at)), "\n"))[0]
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(gone["__id"]) & (F.xxhash64(docs["text"]) == gone["__hash"]), "left")
    left = joined.withColumn("text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(text))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("__gone").isNull(), F.col("n_chars"))
                               .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return left.where(F.col("__gone").isNull() | F.col("text").rlike("[^ \\t-\\r]")).select(*docs.columns)
