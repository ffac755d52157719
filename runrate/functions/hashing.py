"""Data vault hash keys and hashdiffs, as lowercase hexadecimal SHA-256."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    sha2,
    substr,
    unhex,
    when,
)

_HASH_BYTES = 32
# Prefix for non-hash values, which makes them longer than any packed hash.
_ESCAPE = bytes(_HASH_BYTES + 1)


def hash_key(business_key: Column | str) -> Column:
    """Hash a business key into a surrogate key that any loader can compute without a lookup."""
    return sha2(business_key, 256)


def hash_diff(*attributes: Column | str) -> Column:
    """Compute a hashdiff. Nulls and their separators are skipped, so ``(a, null)`` collides with ``(null, a)``."""
    return hash_key(concat_ws("|", *attributes))


def pack_hash(col_name: str) -> Column:
    """Encode hex hashes as binary to halve their shuffle size. Other values are escaped to avoid collisions."""
    is_hash = col(col_name).rlike(rf"\A[0-9a-f]{{{2 * _HASH_BYTES}}}\z")
    return when(is_hash, unhex(col_name)).otherwise(
        concat(lit(_ESCAPE), col(col_name).cast("binary"))
    )


def unpack_hash(col_name: str) -> Column:
    """Decode the output of ``pack_hash`` back to the original string."""
    unescaped_text = substr(col_name, lit(len(_ESCAPE) + 1)).cast("string")
    return when(length(col_name) == _HASH_BYTES, lower(F.hex(col_name))).otherwise(
        unescaped_text
    )
