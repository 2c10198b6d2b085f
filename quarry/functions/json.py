"""JSON payload expressions.

Payloads arrive as JSON text.  They are parsed once into a VARIANT (text that is
not exactly one JSON value gives NULL instead of failing the job) and every
field is then read with ``variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands behind a text that is parsed; no JSON text holds it by chance.
AFTER = "end of the text 5f1d"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; NULL for NULL or text that is not exactly one value.

    Spark's parser stops after the first value and ignores what follows.  As
    the first of two array elements the text must end where the second begins.
    Of repeated keys the last one counts."""
    pair = F.try_parse_json(F.concat(F.lit("["), col(text), F.lit(f',"{AFTER}"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == AFTER, at(pair, "$[0]"))


def at(variant: Column, path: str) -> Column:
    """The JSON value at ``path`` ('$.a.b') as a VARIANT; NULL when missing."""
    return F.variant_get(variant, path, "variant")


def kind_name(variant: Column) -> Column:
    """Spark's type name of a VARIANT value, e.g. 'BIGINT', 'OBJECT<...>'."""
    return F.schema_of_variant(variant)


def json_kind(variant: Column) -> Column:
    """The JSON kind of a value: object, array, string, number, boolean, null."""
    k = kind_name(variant)
    return (F.when(k.startswith("OBJECT"), F.lit("object"))
            .when(k.startswith("ARRAY"), F.lit("array"))
            .when(k == "STRING", F.lit("string"))
            .when(k == "BOOLEAN", F.lit("boolean"))
            .when(k == "VOID", F.lit("null"))
            .when(k.isNotNull(), F.lit("number")))


def is_present_json(variant: Column) -> Column:
    """False for a missing value, JSON null or an object without members."""
    k = kind_name(variant)
    return F.coalesce((k != "VOID") & (k != "OBJECT<>"), F.lit(False))


def present_text(variant: Column, text: Column) -> Column:
    """``text``, the member's JSON text, or NULL where is_present_json is false.
    A JSON string keeps its quotes."""
    return F.when(kind_name(variant) == "STRING", F.to_json(variant)).when(is_present_json(variant), text)


# The pieces of JSON text: strings, numbers and what is between them.
PIECES = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.E+-]*+|[^"0-9-]++'
# Escapes of control characters with capital hexadecimal letters.
CAPITALS = {f"\\u{n:04X}": f"\\u{n:04x}" for n in range(32) if f"{n:04X}" != f"{n:04x}"}


def _plain_number(number: Column) -> Column:
    """A number without exponent or needless zeros; '1.5E-7' becomes '0.00000015'."""
    whole = F.regexp_replace(number, r"\.0$", "")
    sign = F.when(number.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_extract(number, r"([0-9.]+)E", 1), r"\.0$|\.", "")
    power = F.regexp_extract(number, r"E(-?[0-9]+)", 1).try_cast("int")
    ahead = F.rpad(F.substr(digits, F.lit(1), power + 1), power + 1, "0")
    behind = F.substr(digits, power + 2)
    large = F.concat(ahead, F.when(behind != "", F.concat(F.lit("."), behind)).otherwise(""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(~number.contains("E"), whole).otherwise(
        F.concat(sign, F.when(power < 0, small).otherwise(large)))


def _small_escapes(string: Column) -> Column:
    for capital, small in CAPITALS.items():
        # An even number of backslashes before it: the escape is one, not text after a backslash.
        string = F.regexp_replace(string, r"(?<!\\)((?:\\\\)*)" + "\\" + capital, r"$1\\" + small)
    return string


def text(variant: Column) -> Column:
    """A VARIANT as JSON text in one fixed form; NULL for JSON null.

    Members are sorted by name, numbers are plain decimals, and control
    characters are escaped with small hexadecimal letters."""
    written = F.to_json(variant)
    pieces = F.transform(F.regexp_extract_all(written, F.lit(PIECES), F.lit(0)), lambda piece: (
        F.when(piece.startswith('"'), F.when(piece.contains("\\u00"), _small_escapes(piece)).otherwise(piece))
        .when(piece.rlike("^-?[0-9]"), _plain_number(piece)).otherwise(piece)))
    unusual = written.rlike(r"\\u00|[0-9]E|\.0(?![0-9])")
    return F.nullif(F.when(unusual, F.array_join(pieces, "")).otherwise(written), F.lit("null"))
