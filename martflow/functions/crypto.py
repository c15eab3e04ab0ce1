"""AES decryption of Base64 id columns, natively with ``try_aes_decrypt``.

The format is our own: Base64 text of AES ciphertext (GCM by default, as
produced by Spark's ``aes_encrypt``), a caller-supplied 16-, 24- or 32-byte
key, and NULL for anything that does not decrypt. The key is checked before
any plan is built, because ``try_aes_decrypt`` would silently turn a bad key
into NULL for every row. Decryption reads the key from a one-row table, so it
shows neither in query plans nor in event logs.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from martflow.functions.text import ColumnOrName, _col, strip_control_chars

AES_KEY_SIZES = (16, 24, 32)
AES_MODES = ("GCM", "CBC", "ECB")


def validate_key(key: bytes | str) -> bytes:
    """Return the key as bytes, or raise if it is not an AES key size."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) not in AES_KEY_SIZES:
        raise ValueError(f"AES key must be 16, 24 or 32 bytes, got {len(raw)}")
    return raw


def _mode(mode: str) -> str:
    mode = mode.upper()
    if mode not in AES_MODES:
        raise ValueError(f"unsupported AES mode {mode!r}")
    return mode


def _key_column(raw: bytes) -> Column:
    """The key as a scalar subquery: plans name the subquery, not its value."""
    return SparkSession.active().createDataFrame([(bytearray(raw),)], "k binary").scalar()


def decrypt_base64(c: ColumnOrName, key: bytes | str, mode: str = "GCM") -> Column:
    """Plain text of Base64 ciphertext; LF, CR and TAB are removed first.

    NULL for NULL, ``''``, text that is not Base64 and ciphertext that fails
    to decrypt (or to authenticate, in GCM mode) under the key.
    """
    raw = validate_key(key)
    cipher = F.try_to_binary(strip_control_chars(_col(c)), F.lit("base64"))
    plain = F.try_aes_decrypt(cipher, _key_column(raw), F.lit(_mode(mode)))
    return plain.cast("string")


def encrypt_base64(c: ColumnOrName, key: bytes | str, mode: str = "GCM") -> Column:
    """Base64 of the column's UTF-8 text encrypted under the key (NULL stays NULL)."""
    raw = validate_key(key)
    return F.base64(F.aes_encrypt(_col(c).cast("binary"), F.lit(raw), F.lit(_mode(mode))))


def decrypt_column(df, col: str, key: bytes | str, mode: str = "GCM", out: str | None = None):
    """Decrypt a Base64 ciphertext column across a table (see :func:`decrypt_base64`).

    The result replaces ``col`` unless ``out`` names a new column.
    """
    return df.withColumn(out or col, decrypt_base64(col, key, mode))
