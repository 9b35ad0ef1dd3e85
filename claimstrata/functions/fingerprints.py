"""Row hashes, and keyed tokens for pseudonymizing identifiers."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    encode,
    lit,
    sha2,
    to_json,
    unhex,
)

from claimstrata.operators.frames import create_literal_df

# Serialization format for record_hash. Changing either value breaks comparisons with stored hashes.
FIELD_SEPARATOR = "||"
NULL_MARKER = "<null>"

# Block size and padding bytes of HMAC-SHA-256 (RFC 2104).
_HMAC_BLOCK = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def record_hash(columns: Sequence[str]) -> Column:
    """Return the hex SHA-256 of the concatenated columns. Bronze uses it to distinguish changes from redeliveries."""
    string_values = array(*[col(name).cast("string") for name in columns])
    digest = sha2(array_join(string_values, FIELD_SEPARATOR, NULL_MARKER), 256)
    # Spark can't infer that the digest is non-nullable. The coalesce lets null checks skip computing the hash.
    return coalesce(digest, lit(""))


def row_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the values as a JSON array, for comparing rows without shuffling the full rows.

    Unlike in `record_hash`, a string value cannot be mistaken for a null or a field separator.
    """
    return unhex(
        sha2(to_json(array(*[col(name).cast("string") for name in columns])), 256)
    )


def keyed_token(spark: SparkSession, value: Column | str, secret: str) -> Column:
    """Return the hex HMAC-SHA-256 of a string column: deterministic for a given secret and unpredictable without it.

    The key is the SHA-256 of the secret. It is passed as a DataFrame row to keep it out of query plans and event logs.
    """
    if not secret:
        raise ValueError("A token needs a secret that is not empty.")
    key = hashlib.sha256(secret.encode()).digest().ljust(_HMAC_BLOCK, b"\0")
    padded_keys = [
        bytes(byte ^ pad for byte in key) for pad in (_INNER_PAD, _OUTER_PAD)
    ]
    keys_df = create_literal_df(
        spark, [padded_keys], "inner_key binary, outer_key binary"
    )
    inner_digest = unhex(
        sha2(concat(keys_df.select("inner_key").scalar(), encode(value, "UTF-8")), 256)
    )
    return sha2(concat(keys_df.select("outer_key").scalar(), inner_digest), 256)
