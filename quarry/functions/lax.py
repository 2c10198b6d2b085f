"""Lax coercions of JSON values to SQL types.

Payload fields are loosely typed: ids arrive as numbers, quoted strings or
floats, flags as booleans, strings or numbers.  These expressions give the
value a consumer expects, or NULL:

- ``lax_int``:    numbers rounded half away from zero; numeric strings parsed,
                  then rounded; true 1, false 0; NULL otherwise and outside the
                  64-bit range.
- ``lax_string``: strings as they are, other scalars as text ('true', '3.5');
                  NULL for JSON null, objects and arrays.
- ``lax_bool``:   booleans; the strings 'true'/'false' in any case; numbers,
                  non-zero being true; NULL otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.json import kind_name


def lax_int(v: Column) -> Column:
    # Casting through decimal(38,0) rounds half away from zero and parses
    # numeric strings; try_cast to bigint turns overflow into NULL.
    return F.try_variant_get(v, "$", "decimal(38,0)").try_cast("bigint")


def lax_string(v: Column) -> Column:
    k = kind_name(v)
    return F.when(~(k.startswith("OBJECT") | k.startswith("ARRAY")),
                  F.try_variant_get(v, "$", "string"))


def lax_bool(v: Column) -> Column:
    k = kind_name(v)
    text = F.lower(F.try_variant_get(v, "$", "string"))
    numeric = (k == "BIGINT") | (k == "DOUBLE") | (k == "FLOAT") | k.startswith("DECIMAL")
    return (F.when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(k == "STRING", F.when(text == "true", F.lit(True))
                  .when(text == "false", F.lit(False)))
            .when(numeric, F.try_variant_get(v, "$", "double") != 0))


LAX = {"int": lax_int, "str": lax_string, "bool": lax_bool}
