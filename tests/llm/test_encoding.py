"""Cached encoding against the tokenizer itself."""

import array
import random
import zlib

import numpy as np
import pytest

from vigil.llm import encoding, packing, token_counts, token_records

ODD_TEXTS = ["", " ", "  ", "a  b", " a b ", "a\n b", "a \nb", "a\n \nb\n\n", "it's 's", "x <|endoftext|> y",
             "　 a \xa0 b", "tab\there", "un mot, été.\nDeux", "word " * 3000, "的" * 2000, "a\x00b \x1c c"]


@pytest.fixture(scope="module")
def tokenizer():
    return encoding.load_tokenizer()


def library_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_ids_equal_the_library(tokenizer):
    encoder = encoding.IdEncoder()
    draw = random.Random(1)
    parts = [" ", " ", "\n", "\t", "ab", "'s", "1", "!", "é.", "\xa0", "的", "\x85", "😀", "<|endoftext|>"]
    texts = ODD_TEXTS + ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000)]
    for text in texts:
        assert list(array.array("H", encoder.encode(text))) == library_ids(tokenizer, text), repr(text)


def test_full_cache_keeps_ids_right(tokenizer):
    encoder = encoding.IdEncoder()
    encoder.words.limit = 10
    for text in ODD_TEXTS * 2:
        assert list(array.array("H", encoder.encode(text))) == library_ids(tokenizer, text)
        encoder.trim()
        assert len(encoder.words) <= 3000


@pytest.fixture(scope="module")
def odd_docs(make_docs):
    return make_docs([*enumerate(ODD_TEXTS), (3, "a  b"), (None, "no id"), (99, None)])


def test_counts(odd_docs, tokenizer):
    got = {(row.doc_id, row.n_bytes, row.n_tokens, row.over_limit) for row in token_counts.token_counts(odd_docs).collect()}
    want = set()
    for row in odd_docs.collect():
        n = len(library_ids(tokenizer, row.text))
        want.add((row.doc_id, len((row.text or "").encode()), n, n > 512))
    assert got == want


def test_counts_of_nothing(make_docs):
    assert token_counts.token_counts(make_docs([])).count() == 0


def test_records_round_trip(spark, odd_docs, tokenizer, scratch_dir):
    width = token_records.write_token_records(odd_docs, scratch_dir + "/out", end_id=0)
    token_records.write_offset_index(spark, scratch_dir + "/out", width)
    index = token_records.read_offset_index(spark, scratch_dir + "/out").orderBy("start").collect()
    rows = sorted(odd_docs.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0, row.text or ""))
    start = 0
    for row, found in zip(rows, index, strict=True):
        ids = [*library_ids(tokenizer, row.text), 0]
        assert (found.doc_id, found.start, found.n_tokens, found.ids_crc32) == (row.doc_id, start, len(ids), crc(ids))
        start += len(ids)
    shuffled = token_records.read_shuffled(spark, scratch_dir + "/out", width, seed=3).collect()
    key = lambda item: (item[0] is not None, item[0] or 0, item[1])
    assert sorted(((row.doc_id, list(row.token_ids)) for row in shuffled), key=key) == sorted(
        ((row.doc_id, [*library_ids(tokenizer, row.text), 0]) for row in rows), key=key)


def test_damaged_record_is_noticed():
    record = token_records.frame(b"12345678ids") + b"\n"
    assert token_records.record_at(record, 0) == (b"12345678ids", len(record))
    for at in (0, 9, 14, len(record) - 2):
        damaged = bytearray(record)
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            token_records.record_at(bytes(damaged), 0)


def test_packing_holds_every_token_once(odd_docs, tokenizer):
    packed = packing.pack_documents(odd_docs, capacity=64, end_id=2).collect()
    found = {}
    for row in packed:
        found.setdefault(row.doc_id, []).append(row)
    for row in odd_docs.collect():
        ids = [*library_ids(tokenizer, row.text), 2]
        pieces = sorted(found[row.doc_id], key=lambda piece: piece.start)
        assert {crc(ids[p.start:p.start + p.length]) for p in pieces} == {p.ids_crc32 for p in pieces}
        if row.doc_id != 3:
            assert sum(p.length for p in pieces) == len(ids)
            assert [p.length for p in pieces[1:]] == [64] * (len(pieces) - 1)
    sequences = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_of_nothing(make_docs):
    assert packing.pack_documents(make_docs([])).count() == 0


def test_evolution_never_loses_to_best_fit():
    random_lengths = np.random.default_rng(5).integers(1, 101, 400)
    plain = packing.evolve(random_lengths, [], 100, 0, 1)[0]
    best = packing.evolve(random_lengths, [], 100, 40, 1)[0]
    assert best.max() <= plain.max()
    assert np.bincount(best, random_lengths).max() <= 100
    assert best.min() >= 0
