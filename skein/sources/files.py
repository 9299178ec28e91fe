"""Sources.

Line-oriented inputs are read as one ``value`` row per line so that the
parsers, not the reader, decide what a bad line is.  Typed TSV loads are the
all-or-nothing path: a line that does not fit fails the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skein.functions.jsonkinds import as_object, parse


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row (``value``) per line of a file, folder or glob; blank lines kept."""
    return spark.read.text(path)


def read_table_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of landed text files with the ``file_name`` of each.

    Files lie in folders ``file_name=<name>`` below ``path``.  A line ends at a
    line feed, or a carriage return and a line feed, and at nothing else.
    """
    lines = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(path)
    return lines.withColumn("value", F.regexp_replace("value", r"\r\z", ""))


def load_tsv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    header: bool = False,
    quote: str | None = '"',
    comment: str | None = None,
) -> DataFrame:
    """Typed tab-separated load that fails on the first line that does not fit.

    ``quote=None`` turns quoting off, so a double quote is an ordinary
    character.  ``comment`` skips lines that start with that character.
    Empty fields load as NULL.  Whole numbers have ASCII digits only.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    whole = {f.name: f.dataType for f in schema.fields if f.dataType.typeName() in ("long", "integer")}
    as_text = StructType([StructField(f.name, StringType() if f.name in whole else f.dataType) for f in schema.fields])
    reader = (
        spark.read.schema(as_text)
        .option("sep", "\t")
        .option("header", str(header).lower())
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .option("quote", "" if quote is None else quote)
        .option("escape", "\u0000" if quote is None else "\\")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    )
    if comment:
        reader = reader.option("comment", comment)
    rows = reader.csv(path)
    wrong = lambda c: F.raise_error(F.concat(F.lit("Malformed whole number: "), c))
    number = lambda c, kind: F.when(c.isNull() | c.rlike(r"\A[+-]?[0-9]+\z"), c.cast(kind)).otherwise(wrong(c).cast(kind))
    return rows.select(*[number(F.col(f"`{n}`"), whole[n]).alias(n) if n in whole else F.col(f"`{n}`") for n in schema.names])


def read_messages(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Newline-delimited JSON of mixed shapes, kept as raw text with its keys.

    No schema inference pass: ``keys`` holds the top-level member names, or
    NULL when the line is not a JSON object.  Objects with repeated keys need
    the session settings of :func:`skein.session.use_utc`.
    """
    lines = read_lines(spark, path)
    members = as_object(parse("value"))
    return lines.select("value", F.map_keys(members).alias("keys"))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of a catalog table."""
    return spark.table(name)


def read_query(spark: SparkSession, sql: str) -> DataFrame:
    """A SQL query over catalog tables as a source."""
    return spark.sql(sql)
