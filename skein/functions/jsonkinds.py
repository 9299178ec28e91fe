"""Typed access to JSON text through Spark's variant type.

``try_parse_json`` stops reading at the end of the first value, so texts are
parsed as the first of two array elements: anything after the value then breaks
the syntax or moves the second one.  Of repeated keys the last counts, which
needs the session setting ``spark.sql.variant.allowDuplicateKeys`` (see
:data:`skein.session.SESSION_SETTINGS`).  And ``schema_of_variant`` tells a JSON number from a JSON
string, which string-typed ``from_json`` leaves cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Variant kinds that hold a JSON integer within 64 bits.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

#: Digits only: the string form of an id or a millisecond timestamp.
DIGITS_SHAPE = r"\A[0-9]+\z"


def parse(col: Column | str) -> Column:
    """Variant of a JSON text; NULL when the text is not valid JSON."""
    c = F.col(col) if isinstance(col, str) else col
    end = F.xxhash64(c).cast("string")  # no text can hold its own hash to feign the end
    both = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), end, F.lit('"]')))
    alone = (F.try_variant_get(both, "$[1]", "string") == end) & F.variant_get(both, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(both, "$[0]", "variant"))


def as_object(variant: Column) -> Column:
    """The top-level members as ``map<string, variant>``; NULL unless an object."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


def member(variant: Column, path: str) -> Column:
    """The variant at ``path``: SQL NULL when absent, variant null for JSON null."""
    return F.variant_get(variant, path, "variant")


def kind(variant: Column, path: str) -> Column:
    """JSON kind at ``path`` as Spark names it: STRING, BIGINT, DOUBLE, OBJECT<..>, VOID ..."""
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def string_at(variant: Column, path: str) -> Column:
    """The JSON string at ``path``; NULL when absent or of another kind."""
    return F.when(kind(variant, path) == "STRING", F.variant_get(variant, path, "string"))


def integer_or_digits_at(variant: Column, path: str) -> Column:
    """64-bit integer from a JSON integer or a JSON string of decimal digits."""
    k = kind(variant, path)
    as_text = F.variant_get(variant, path, "string")
    return (
        F.when(k.isin(*INTEGER_KINDS), F.variant_get(variant, path, "bigint"))
        .when((k == "STRING") & as_text.rlike(DIGITS_SHAPE), as_text.try_cast("long"))
    )


def number_at(variant: Column, path: str) -> Column:
    """A JSON number at ``path`` as double; NULL for strings, null and the rest."""
    k = kind(variant, path)
    numeric = k.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(variant, path, "double"))
