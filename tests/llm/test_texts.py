"""Tests that vectorised text and packet operations match their plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from runrate.llm.exchange import read_packets, make_records, build_packets
from runrate.llm.texts import TextBuffer, iter_chunks
from tests.llm.support import split_words

TEXTS = st.lists(
    st.none() | st.text("aAbé😀 \t\n\v\f\r\0\x1c ", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_word_hashes_are_consistent_and_collision_free(column, lower):
    buffer = TextBuffer(pa.array(column, pa.string()), lower=lower)
    spans = buffer.words()
    expected = [split_words(text, lower=lower) for text in column]
    assert spans.counts.tolist() == [len(words) for words in expected]
    words = [word for words in expected for word in words]
    hashes = buffer.hashes(spans.starts, spans.lengths)
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_chunks_contain_each_text_once_without_splitting():
    column = pa.array(["x" * size for size in (0, 900, 5, 5000, 5, 0, 700)] + [None])
    chunks = [
        column[chunk_slice].to_pylist() for chunk_slice in iter_chunks(column, 1000)
    ]
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk] == column.to_pylist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=30))
def test_packets_round_trip_with_unsorted_keys(keys):
    dtype = np.dtype([("key", "u8"), ("weight", "f4")])
    records = make_records(
        dtype, key=np.array(keys, np.uint64), weight=np.arange(len(keys))
    )
    received, senders = read_packets(
        build_packets(records, np.arange(len(keys)) // 4, sender=7), dtype
    )
    assert received.tolist() == records.tolist()
    assert senders.tolist() == [7] * len(keys)
