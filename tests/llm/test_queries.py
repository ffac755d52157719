"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from runrate.definitions import load_definition
from runrate.llm import queries
from runrate.llm.inputs import CORPUS_SCHEMAS, read_corpus
from runrate.llm.packing import TOKENIZER_FILENAME, resolve_tokenizer_path
from runrate.sources.inputs import input_path
from runrate.sources.literals import create_empty_df
from runrate.sources.scratch import materialize
from tests.llm.brute_force import remove_repeated_spans, jaccard_groups
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support.compare import assert_same_rows, sort_rows, collect_rows

JOBS = (
    queries.pitman_yor_scores,
    queries.power_of_two_packing,
    queries.isolation_forest_quality,
    queries.suffix_merge_dedup,
    queries.language_predictions,
    queries.hilbert_shards,
    queries.prefix_tree_groups,
    queries.poisson_mixture,
    queries.toxicity_scores,
    queries.one_bit_neighbours,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def tables(medium_data):
    return {
        name: pd.read_parquet(input_path(medium_data, name)) for name in CORPUS_SCHEMAS
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.pitman_yor_scores, "add_one_word_scores"),
        (queries.isolation_forest_quality, "quality_rule_counts"),
        (queries.prefix_tree_groups, "shingle_similarity_groups"),
    ],
)
def test_exact_columns_match_sql_definition(spark, medium_data, job, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(input_path(medium_data, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(load_definition(statement)).to_arrow_table()
    actual = job(spark, medium_data).select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_suffix_dedup_digests_match_brute_force(spark, medium_data, tables):
    deduplicated = remove_repeated_spans(
        list(zip(tables["documents"].doc_id, tables["documents"].text, strict=True)), 50
    )
    expected = [
        (i, size, size - len(kept_bytes), len(spans), sha256(kept_bytes).hexdigest())
        for i, size, kept_bytes, spans in deduplicated
    ]
    assert collect_rows(queries.suffix_merge_dedup(spark, medium_data)) == sort_rows(
        expected
    )


def test_packed_sequence_checksums_match_reference_tokenizer(
    spark, medium_data, tables
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILENAME)))
    texts = tables["documents"].set_index("doc_id").text
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    sequences = queries.power_of_two_packing(spark, medium_data).collect()
    assert sum(row.length for row in sequences) == sum(map(len, tokens_by_doc.values()))
    assert max(row.length for row in sequences) == 4096
    for row in sequences:
        expected_ids = tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))


def test_shards_contain_each_document_once(spark, medium_data, tables):
    shards = queries.hilbert_shards(spark, medium_data).collect()
    texts = [
        (row.doc_id, row.text.encode()) for row in tables["documents"].itertuples()
    ]
    assert sorted(row[:3] for row in shards) == sorted(
        (i, len(text) + 16, zlib.crc32(text)) for i, text in texts
    )
    assert Counter(row.shard for row in shards) == dict.fromkeys(
        range(40), len(texts) // 40
    )


def test_held_out_language_predictions_are_accurate_and_calibrated(
    spark, medium_data, tables
):
    predictions = (
        queries.language_predictions(spark, medium_data)
        .where("held_out")
        .toPandas()
        .merge(tables["documents"])
    )
    accuracy = (predictions.lang_pred == predictions.lang).mean()
    assert accuracy >= 0.98
    assert predictions.score.mean() == pytest.approx(accuracy, abs=0.03)


def test_held_out_toxicity_predictions_meet_recall_and_false_positive_targets(
    spark, medium_data, tables
):
    predictions = (
        queries.toxicity_scores(spark, medium_data)
        .where("held_out")
        .toPandas()
        .merge(tables["labels"])
    )
    positive_rate_by_label = predictions.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] <= 0.05
    assert positive_rate_by_label[1] >= 0.5


def test_neighbour_search_meets_recall_target(spark, medium_data, tables):
    embeddings = np.stack(tables["embeddings"].sort_values("vec_id").embedding).astype(
        float
    )
    similarities = embeddings @ embeddings.T
    np.fill_diagonal(similarities, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(embeddings), 20)
        for vec_id in np.argsort(-similarities[query_id])[:20]
    }
    actual = collect_rows(
        queries.one_bit_neighbours(spark, medium_data).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.98 * len(expected)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    for name, schema in CORPUS_SCHEMAS.items():
        create_empty_df(spark, schema).write.parquet(input_path(str(tmp_path), name))
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert list(
            pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS)
        ) == [[]] * len(JOBS)


def test_each_pipeline_stage_processes_previous_stage_output(spark, small_data):
    sample = read_corpus(spark, small_data)
    long_text = sample.orderBy("n_chars").tail(1)[0].text
    edge_case_docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS, start=-99), (None, long_text[::-1], None, None)],
    )
    stage_dfs = [
        with_conflicting_columns(
            sample.unionByName(sample.where("doc_id < 9")).unionByName(edge_case_docs)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_data)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, doc_deduped, passage_deduped, mixed = (
        collect_rows(df.select("doc_id", "text")) for df in stage_dfs[:-1]
    )

    low_quality_ids = {
        row.doc_id
        for row in read_corpus(spark, small_data, "labels")
        .where("quality = 0")
        .collect()
    }
    assert set(filtered) < set(raw)
    assert len(filtered) > 0.7 * len(raw)
    assert not low_quality_ids & {doc_id for doc_id, _ in filtered}
    canonical_ids = {
        canonical_id for _, _, canonical_id, _ in jaccard_groups(filtered, 5, "0.8")
    }
    assert doc_deduped == sort_rows(
        {row for row in filtered if row[0] in canonical_ids}
    )
    expected = [
        (doc_id, kept_bytes.decode(errors="ignore"))
        for doc_id, _, kept_bytes, _ in remove_repeated_spans(doc_deduped, 50)
    ]
    assert doc_deduped != passage_deduped == [row for row in expected if row[1].strip()]
    assert stage_dfs[3].where("n_chars != length(text)").isEmpty()
    assert set(mixed) < set(passage_deduped)
    assert len(mixed) == pytest.approx(len(passage_deduped), rel=0.25)
    assert collect_rows(stage_dfs[-1].where("start = 0").select("doc_id")) == [
        (doc_id,) for doc_id, _ in mixed
    ]
