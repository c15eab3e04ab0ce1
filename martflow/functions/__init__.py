"""Column expressions: text rules, strict JSON fields and AES decryption."""

from martflow.functions.crypto import decrypt_base64, decrypt_column, encrypt_base64, validate_key
from martflow.functions.json import extract_json_fields
from martflow.functions.text import (
    audit_stamp,
    concat_fields,
    field_count,
    int_or_zero,
    java_split,
    leading_token,
    normalize_text,
    resolve_visitor_id,
    split_token,
    strip_control_chars,
    with_audit_columns,
    yn_flag,
)

__all__ = [
    "audit_stamp",
    "concat_fields",
    "decrypt_base64",
    "decrypt_column",
    "encrypt_base64",
    "extract_json_fields",
    "field_count",
    "int_or_zero",
    "java_split",
    "leading_token",
    "normalize_text",
    "resolve_visitor_id",
    "split_token",
    "strip_control_chars",
    "validate_key",
    "with_audit_columns",
    "yn_flag",
]
