"""Tests that packed sequences preserve the tokenizer's token IDs exactly."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runrate.llm.packing import (
    TOKENIZER_FILENAME,
    decompose_lengths,
    pack_documents,
    resolve_tokenizer_path,
    write_buckets,
)
from runrate.llm.tokenizing import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_lines
from tests.support.plans import get_physical_plan

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\x1c",
        "\x85",
        " ",
        "'s",
        "It",
        "é",
        "́",
        "Σ",
        "İ",
        "42",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module", params=[TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer_json = resolve_tokenizer_path(request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, remembered_words=50), Tokenizer.from_str(
        tokenizer_json
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, counts = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_lengths_decompose_into_powers_of_two_up_to_max_length():
    doc_indices, exponents = decompose_lengths(np.array([21, 1, 8]), 8)
    assert list(zip(doc_indices, 1 << exponents, strict=True)) == [
        (0, 8),
        (0, 8),
        (0, 4),
        (0, 1),
        (1, 1),
        (2, 8),
    ]


def test_packs_each_token_once_and_fills_batches(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randrange(60)) for _ in range(200)),
    ]
    docs = with_conflicting_columns(documents(spark, texts)).coalesce(2)
    sequences = pack_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        end_id=2,
        max_length=16,
        batch_tokens=32,
    ).collect()
    tokens_by_doc = [[] for _ in texts]
    for row in sorted(sequences):
        assert (row.start, len(row.token_ids)) == (
            len(tokens_by_doc[row.doc_id]),
            4 * row.length,
        )
        tokens_by_doc[row.doc_id] += np.frombuffer(row.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILENAME)))
    assert tokens_by_doc == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert all(row.doc_tokens == len(tokens_by_doc[row.doc_id]) for row in sequences)
    assert {row.length for row in sequences} == {1, 2, 4, 8, 16}
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    batch_sizes = Counter((row.batch_id, row.length) for row in sequences)
    assert len(batch_sizes) == len({row.batch_id for row in sequences})
    assert (
        sum(count * length != 32 for (_, length), count in batch_sizes.items()) <= 2 * 5
    )


def test_duplicates_and_null_ids_are_packed_without_shuffle_and_partitioned_by_length(
    spark, tmp_path
):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, None)])
    sequences = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=2
    )
    assert collect_lines(sequences, "doc_id", "length") == [
        "null | 1",
        "1 | 1",
        "1 | 1",
        "1 | 2",
        "1 | 2",
    ]
    assert "Exchange" not in get_physical_plan(sequences)
    write_buckets(sequences, str(tmp_path / "buckets"))
    assert sorted(path.name for path in tmp_path.glob("buckets/length=*")) == [
        "length=1",
        "length=2",
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "buckets")).select(*sequences.columns),
        sequences,
    )


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            documents(spark, []),
            resolve_tokenizer_path(TOKENIZER_FILENAME),
            end_id=2,
            max_length=3000,
        )
