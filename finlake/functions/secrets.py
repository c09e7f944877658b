"""Masking and column encryption of provider keys.

Encryption is AES-GCM (authenticated, with a random IV per value) under the
SHA-256 digest of a secret, stored as base64 text. Decryption never fails a
batch: a value that is not base64, was written under another secret, or was
tampered with decrypts to NULL.

A literal secret can show up in query plans and event logs; set
``spark.sql.redaction.string.regex`` on clusters that keep them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _key(secret: str) -> Column:
    return F.unhex(F.sha2(F.lit(secret), 256))


def encrypt_column(c, secret: str) -> Column:
    """Randomized AES-GCM encryption of a string column, as one-line base64 text."""
    cipher = F.aes_encrypt(_col(c).cast("binary"), _key(secret), F.lit("GCM"))
    return F.regexp_replace(F.base64(cipher), r"[\r\n]", "")


def decrypt_column(c, secret: str) -> Column:
    """Inverse of :func:`encrypt_column`; NULL for anything that does not decrypt."""
    raw = F.try_to_binary(_col(c), F.lit("base64"))
    return F.try_aes_decrypt(raw, _key(secret), F.lit("GCM")).cast("string")


def mask_column(c) -> Column:
    """All but the last four characters replaced by '*'; four or fewer give '****'."""
    c = _col(c)
    n = F.length(c)
    return F.when(n <= 4, F.lit("****")).otherwise(
        F.concat(F.repeat(F.lit("*"), n - 4), F.substring(c, -4, 4)))
