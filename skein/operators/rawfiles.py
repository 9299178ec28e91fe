"""Typed tab-separated lines, taken as they are: a line fits the columns or it does not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampType

from skein.functions.parsing import iso_instant, strict_long
from skein.operators.common import derive_once

#: A field that starts with a double quote ends with the next single one; two stand for one, and tabs inside are text.
_QUOTED_OR_PLAIN = r'"(?:[^"]++|"")*+"|(?!")[^\t]*+'


def _fields(value: Column, columns: int, quoted: bool) -> tuple[Column, Column]:
    """The fields of a line, and if there are as many as ``columns`` and all quotes are in order."""
    if not quoted:
        fields = F.split(value, "\t", -1)
        return fields, F.size(fields) == columns
    line = F.concat(F.lit("\t"), value)
    found = F.regexp_extract_all(line, F.lit(rf"\t({_QUOTED_OR_PLAIN})"), F.lit(1))
    plain = lambda f: F.when(f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.transform(found, plain), line.rlike(rf"\A(?:\t(?:{_QUOTED_OR_PLAIN})){{{columns}}}\z")


def typed_lines(lines: DataFrame, schema: StructType, quoted: bool, keep: list[str]) -> DataFrame:
    """``keep`` columns, the columns of ``schema`` read from ``value``, and ``fits``.

    With ``quoted`` off, a double quote is an ordinary character.  Empty fields
    are NULL, and nothing is trimmed.  A line does not fit if its number of
    fields, a quote, a whole number or a time is wrong.
    """
    fields, in_order = _fields(F.col("value"), len(schema), quoted)
    cut = derive_once(lines, [*dict.fromkeys([*keep, "value"])], {"_fields": fields, "_in_order": in_order})
    derived, fits = {}, F.col("_in_order")
    for i, column in enumerate(schema):
        text = F.nullif(F.get("_fields", F.lit(i)), F.lit(""))
        parse = {LongType: strict_long, TimestampType: iso_instant}.get(type(column.dataType))
        derived[column.name] = parse(text) if parse else text
        if parse:
            fits = fits & (text.isNull() | derived[column.name].isNotNull())
    return derive_once(cut, keep, {**derived, "fits": fits})
