"""Test data helpers for the corpus tests. All texts are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runrate.llm.inputs import CORPUS_SCHEMAS
from runrate.sources.literals import create_literal_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "A b",
    "nul\0byte nul\0byte",
    "no break space",
    "😀 É é\r\n😀 É é\r\n",
    "x" * 3000,
)
# The operators' internal and output column names, in varying letter case, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "ROW_2",
        "others",
        "receiver",
        "sender",
        "packet",
        "priority",
        "count",
        "copies",
        "copy",
        "rate",
        "draw",
    ),
    *(
        "order",
        "key",
        "place",
        "before",
        "Shard",
        "score",
        "kept",
        "n_words",
        "n_bytes",
        "identity",
        "_0",
        "a.b`c",
    ),
)


def split_words(text: str | None, *, lower: bool = False) -> list[str]:
    normalized = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def generate_text(
    rng: Random, n_words: int, syllables: str = "ta re mi son ber qui lo an e th or ü"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from texts (assigned IDs from 0) or tuples starting with ``(doc_id, text)``."""
    records = []
    for i, row in enumerate(rows):
        doc_id, text, *metadata = row if isinstance(row, tuple) else (i, row)
        records.append(
            (
                doc_id,
                text,
                *metadata,
                *("en", "web")[len(metadata) :],
                text and len(text) or None,
            )
        )
    return create_literal_df(spark, records, CORPUS_SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final executed plan, in which a reused exchange shows its input only once."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
