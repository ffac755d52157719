"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when
from pyspark.sql.types import StructType

from runrate.llm.inputs import CORPUS_SCHEMAS, read_corpus
from runrate.llm.jaccard_join import drop_near_duplicates
from runrate.llm.mixing import mix_sources
from runrate.llm.packing import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILENAME,
    pack_documents,
    resolve_tokenizer_path,
)
from runrate.llm.quality import filter_by_quality
from runrate.llm.suffix_dedup import remove_repeated_passages
from runrate.sources.scratch import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or anomalous. Null and empty texts count as too short."""
    return filter_by_quality(docs, read_corpus(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates and duplicate rows, keeping the first of each group. Texts with no words are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more found in an earlier document, and drop documents this leaves blank.

    ``n_chars`` is recomputed for modified texts. All other rows, including null texts, are unchanged.
    """
    aliased_df = _alias_extra_columns(docs)
    is_modified = size("removed_spans") > 0
    deduped_df = remove_repeated_passages(aliased_df, min_bytes=50).where(
        ~is_modified | col("text").rlike(r"\S")
    )
    result_df = deduped_df.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    )
    return result_df.select(*aliased_df.columns).toDF(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled documents keep their ``doc_id``. Null is treated as a separate source.
    """
    aliased_df = _alias_extra_columns(docs)
    return (
        mix_sources(aliased_df, temperature=2.0)
        .select(*aliased_df.columns)
        .toDF(*docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, duplicates included, into sequences of up to 4096 tokens. Null text yields one end token."""
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("jaccard_join", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias extra columns by position to avoid name collisions with columns that operators add."""
    base_cols = StructType.fromDDL(CORPUS_SCHEMAS["documents"]).names
    return docs.toDF(
        *(
            name if name.lower() in base_cols else f"extra_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
