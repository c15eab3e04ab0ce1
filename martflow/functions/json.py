"""Top-level string fields of JSON text, with a strict failure rule.

A field reads as its string value only when the text is exactly one JSON
object (white space around it allowed) and the key's last occurrence holds a
string. A JSON ``null`` gives NULL; anything else (missing key, a number or
nested value, malformed or single-quoted text, text after the object, a
top-level array, NULL input) gives the empty string.

The check is done natively with Spark's variant parser: the text is parsed
once wrapped in ``[...]`` and once as the value of ``{"v": ...}``. A parser
that stops after the first complete value could ignore trailing text in one
wrapping, but never in both, so requiring both to parse rejects every text
that is not a single value. Trailing text escapes a one-element ``[...]``
wrapping only when it starts with ``]``, so the second parse runs only for
texts holding a ``]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Repeated keys keep their last occurrence instead of failing the parse.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def _json_path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$[0]['{escaped}']"


def _strict_field(wrapped: Column, valid: Column, key: str) -> Column:
    value = F.try_variant_get(wrapped, _json_path(key), "variant")
    return (
        F.when(valid & (F.schema_of_variant(value) == "STRING"),
               F.try_variant_get(value, "$", "string"))
        .when(valid & F.is_variant_null(value), F.lit(None).cast("string"))
        .otherwise(F.lit(""))
    )


def extract_json_fields(
    df: DataFrame,
    col: str,
    keys: list[str],
    names: list[str] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Append one string column per key, lifted from the JSON text in ``col``.

    ``names`` renames the outputs (default: the keys). ``strict=False`` uses
    ``get_json_object`` instead, which returns scalar text for numbers and
    tolerates trailing text, with ``''`` for what it cannot read.
    """
    names = names or keys
    if not strict:
        return df.withColumns({
            name: F.coalesce(F.get_json_object(F.col(col), f"$.{key}"), F.lit(""))
            for key, name in zip(keys, names)
        })
    df.sparkSession.conf.set(DUPLICATE_KEYS_CONF, "true")
    body = F.col(col)
    tmp_arr, tmp_valid = "__json_in_array", "__json_valid"
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    parsed = df.withColumn(tmp_arr, in_array)
    # The wrapping must hold exactly one value. Text after it that starts with
    # ']' can still hide from this check, so bodies holding a ']' are parsed
    # a second time, wrapped as an object value.
    single = F.size(F.try_variant_get(F.col(tmp_arr), "$", "array<variant>")) == 1
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    valid = F.when(F.col(tmp_arr).isNull() | ~single, F.lit(False)) \
        .when(~body.contains("]"), F.lit(True)) \
        .otherwise(in_object.isNotNull())
    parsed = parsed.withColumn(tmp_valid, valid)
    return parsed.withColumns({
        name: _strict_field(F.col(tmp_arr), F.col(tmp_valid), key) for key, name in zip(keys, names)
    }).drop(tmp_arr, tmp_valid)
