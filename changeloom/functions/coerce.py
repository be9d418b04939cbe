"""Lenient value coercions, as loose JSON tree readers apply them.

Off by default: the jobs keep SQL NULLs and 64-bit ids.  With lenient
coercion, a row image is read as a variant so that JSON null and a missing
field stay distinguishable:

* ids: a number truncated toward zero and clamped to the 32-bit range, as
  text; null, missing or non-numeric gives ``'0'``;
* text: a string verbatim, JSON null gives ``'null'``, missing or a
  container gives ``''``, numbers and booleans give their JSON text;
* longs: truncated to 64 bits; null or missing gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def image_variant(json_text: Column) -> Column:
    return F.try_parse_json(json_text)


def clamp_int32(x: Column) -> Column:
    """Truncate toward zero and saturate at the 32-bit range; null and NaN give 0."""
    d = F.coalesce(x.cast("double"), F.lit(0.0))
    d = F.nanvl(d, F.lit(0.0))
    return F.greatest(F.least(F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast("double"), F.lit(float(INT32_MAX))), F.lit(float(INT32_MIN))).cast("int")


def _number(v: Column, path: str, kind: str) -> Column:
    """The number at ``path`` as ``kind``; null for other JSON values, texts of digits and booleans too."""
    named = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(named.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(v, path, kind))


def coerce_int_key(v: Column, path: str) -> Column:
    """Field at ``path`` of variant ``v`` as a 32-bit key in decimal text."""
    return clamp_int32(_number(v, path, "double")).cast("string")


def coerce_int(v: Column, path: str) -> Column:
    return clamp_int32(_number(v, path, "double"))


def coerce_long(v: Column, path: str) -> Column:
    d = F.try_variant_get(v, path, "double")
    whole = F.when(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "BIGINT", F.try_variant_get(v, path, "bigint"))
    return F.coalesce(whole, F.when(~F.isnan(d), d).try_cast("bigint"), F.lit(0).cast("bigint"))


def coerce_text(v: Column, path: str, written: Column | None = None) -> Column:
    """Field at ``path`` of variant ``v`` as text; ``written`` is the JSON text of a number there."""
    x = F.variant_get(v, path, "variant")
    kind = F.schema_of_variant(x)
    return (
        F.when(x.isNull(), F.lit(""))
        .when(F.is_variant_null(x), F.lit("null"))
        .when(kind == "STRING", F.variant_get(x, "$", "string"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .otherwise(F.to_json(x) if written is None else F.coalesce(written, F.to_json(x)))
    )

