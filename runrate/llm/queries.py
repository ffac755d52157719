"""Queries that run the corpus operators with production parameters on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from runrate.llm.inputs import in_fold, read_corpus
from runrate.llm.jaccard_join import find_similarity_groups
from runrate.llm.language_id import fit_language_model
from runrate.llm.mixing import mix_sources
from runrate.llm.neighbours import build_index
from runrate.llm.packing import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILENAME,
    pack_documents,
    resolve_tokenizer_path,
)
from runrate.llm.pitman_yor import fit_pitman_yor
from runrate.llm.quality import ASPECTS, assess_quality
from runrate.llm.sharding import assign_shards
from runrate.llm.suffix_dedup import remove_repeated_passages
from runrate.llm.toxicity import fit_toxicity_model, estimate_class_prior


def pitman_yor_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language model on 6/7 of the documents and return the probability and perplexity of every document."""
    docs = read_corpus(spark, sf_dir)
    held_out = in_fold(2, 7)
    model = fit_pitman_yor(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def power_of_two_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the tokenized documents into unpadded sequences of up to 4096 tokens and return each with its checksum."""
    sequences = pack_documents(
        read_corpus(spark, sf_dir),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        end_id=END_OF_DOCUMENT_ID,
    )
    return sequences.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "batch_id",
    )


def isolation_forest_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quality rule statistics, ``kept`` flag and anomaly scores for every document."""
    quality_df = assess_quality(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        *(f"{aspect}_anomaly" for aspect in ASPECTS),
    )


def suffix_merge_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document and return per-document removal stats."""
    deduped_df = remove_repeated_passages(
        read_corpus(spark, sf_dir).select("doc_id", "text"), min_bytes=50
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language identifier on 2/3 of the documents and predict the language of every document."""
    docs = read_corpus(spark, sf_dir)
    held_out = in_fold(1, 3)
    predictions = fit_language_model(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the documents to 40 shards with equal row counts, clustered by source, language and length."""
    sharded_df = assign_shards(
        read_corpus(spark, sf_dir), ["source", "lang", "n_chars"], shards=40
    )
    return sharded_df.select(
        "doc_id",
        (octet_length(_text_or_empty()).cast("long") + 16).alias("size"),
        crc32(_text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def prefix_tree_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return find_similarity_groups(
        read_corpus(spark, sf_dir), shingle_words=3, threshold=0.9
    ).drop("text_hash")


def poisson_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_corpus(spark, sf_dir), temperature=2.0)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a toxicity model on 4/5 of the documents using their positive labels, and score every document."""
    docs = read_corpus(spark, sf_dir)
    held_out = in_fold(0, 5)
    labels = read_corpus(spark, sf_dir, "labels").where(~held_out)
    model = fit_toxicity_model(
        docs.where(~held_out),
        labels.where(col("toxic") == 1),
        estimate_class_prior(labels),
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def one_bit_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    return build_index(vectors).search(vectors.where(col("vec_id") % 20 == 0), k=20)


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
