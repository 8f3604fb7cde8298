"""Token ids, their files and their packing against the tokenizer itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelpulse.llm.packing import pack_documents, plan_slots
from parcelpulse.llm.token_codes import read_ids, read_token_codes, to_levels, write_token_codes
from parcelpulse.llm.tokens import Encoder, encoder, vocabulary_text
from parcelpulse.session import fresh_subdir

from .rows import documents, sentence


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary_text(None))


def ids_of(tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


TEXTS = [None, "", " ", "  a  b ", "a b\n c\t d", "it's we'll 12 345", "<|endoftext|> a<|endoftext|>b", "x" * 3000, "é 😀 ß  　 z", "a \x1c b", "same", "same"]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab1 .'\n\t 　\x1c\x85é😀<|>", max_size=30))
def test_chunks_encode_like_whole_texts(tokenizer, text):
    found = encoder(vocabulary_text(None)).encode(pa.array([text], pa.string()), 2)[0]
    assert np.frombuffer(found, "<u4").tolist() == ids_of(tokenizer, text)


def test_words_around_line_breaks_are_remembered_alone():
    fresh = Encoder(vocabulary_text(None))
    fresh.encode(pa.array(["one two\nthree two\nfour"]), 2)
    assert set(fresh._known) == {"two", "\nthree", "\nfour"}


def test_few_remembered_chunks_give_the_same_ids(tokenizer):
    small = Encoder(vocabulary_text(None), remembered=50)
    for k in range(5):
        text = " ".join(f"w{n}" for n in range(40 * k, 40 * k + 41))
        assert np.frombuffer(small.encode(pa.array([text]), 2)[0], "<u4").tolist() == ids_of(tokenizer, text)
        assert len(small._known) <= 50


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=2000), st.data())
def test_any_run_of_codes_can_be_read(ids, data):
    levels = to_levels(np.array(ids, dtype=np.uint32))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert read_ids(levels, start, stop).tolist() == ids[start:stop]


def test_files_hold_all_ids_in_order(spark, tokenizer):
    rng = random.Random(6)
    texts = TEXTS + [sentence(rng, rng.randint(1, 400)) for _ in range(40)]
    path = fresh_subdir(spark, "codes")
    write_token_codes(documents(spark, texts), path)
    start = 0
    for r, text in zip(read_token_codes(spark, path).orderBy("doc_id").collect(), texts, strict=True):
        ids = ids_of(tokenizer, text)
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_no_documents_give_no_codes(spark):
    path = fresh_subdir(spark, "codes")
    write_token_codes(documents(spark, []), path)
    assert read_token_codes(spark, path).collect() == []


def best_fit_count(lengths: list[int], capacity: int) -> int:
    """Sequences that best fit takes when it places one piece at a time, longest first."""
    free: list[int] = []
    for length in sorted(lengths, reverse=True):
        space = min((f for f in free if f >= length), default=capacity)
        if space in free:
            free.remove(space)
        free.append(space - length)
    return len(free)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30)))
def test_slots_never_overlap_or_overflow(histogram):
    used: dict[int, set[int]] = {}
    ranks: dict[int, list[int]] = {}
    for length, low, high, first, offset, per in plan_slots(histogram, 64):
        for r in range(low, high):
            place = offset + (r - low) % per * length
            taken = used.setdefault(first + (r - low) // per, set())
            assert place + length <= 64 and not taken.intersection(range(place, place + length))
            taken.update(range(place, place + length))
            ranks.setdefault(length, []).append(r)
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in histogram.items()}
    assert all(taken == set(range(len(taken))) for taken in used.values())
    assert len(used) == best_fit_count([k for k, n in histogram.items() for _ in range(n)], 64)


def test_pieces_hold_each_document(spark, tokenizer):
    rng = random.Random(8)
    texts = TEXTS + [sentence(rng, rng.choice([5, 50, 1500])) for _ in range(60)]
    rows = pack_documents(documents(spark, texts)).orderBy("doc_id", "piece").collect()
    places: dict[int, list[tuple[int, int]]] = {}
    for k, text in enumerate(texts):
        own, ids = [r for r in rows if r.doc_id == k], ids_of(tokenizer, text)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 1024 for r in own[1:])
        assert len(own) == -(-len(ids) // 1024)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for taken in places.values():
        end = 0
        for offset, length in sorted(taken):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(places) <= 1.05 * sum(r.length for r in rows) / 1024 + 1


def test_repeated_ids_and_no_rows(spark):
    rows = pack_documents(documents(spark, ["a", "a", None], [1, 1, None])).collect()
    assert len(rows) == 3 and len({(r.sequence_id, r.offset) for r in rows}) == 3
    assert pack_documents(documents(spark, [])).select(F.sum("length")).first()[0] is None
