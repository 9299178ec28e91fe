"""Tables whose rows are replaced by pointing to new folders.

New rows are written beside the old ones, and the catalog then points to them in
one step, so a reader or a crash meets the old rows or the new ones.  Folders that
are no longer pointed to are removed if this process wrote them, except for the
last, which running readers may still need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Column that says in which part of a divided table a row lies.
PART = "part"
_PARTS_PROPERTY = "skein.parts"

#: Folders that this process wrote, oldest first, for each table, part of a table or changelog.
_written: dict[object, list[str]] = {}


def quoted(name: str) -> str:
    """A table name for SQL text, each part between backticks."""
    return ".".join(f"`{part}`" for part in name.split("."))


def remove_written(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has written itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _written_folder(df: DataFrame, base: str, by: list[str] | None = None) -> str:
    """Write ``df`` to a new folder below ``base``; nothing stays if that fails."""
    folder = f"{base.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    try:
        df.write.parquet(folder, partitionBy=by)
    except Exception:
        remove_written(df.sparkSession, folder)
        raise
    return folder


def now_at(spark: SparkSession, what: object, folder: str, keep: int) -> None:
    """Note that the rows of ``what`` are now in ``folder``, just written, and remove what lies more than ``keep`` versions back."""
    folders = _written.setdefault(what, [])
    folders.append(folder)
    while len(folders) > max(1, keep):
        remove_written(spark, folders.pop(0))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _base(spark: SparkSession, name: str, path: str | None) -> str:
    return path or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name.replace('.', '/')}_versions"


def write_version(df: DataFrame, name: str, path: str | None = None) -> str:
    """Write the next rows of a table to a new folder, to which :func:`replace_table` can point it later."""
    return _written_folder(df, _base(df.sparkSession, name, path))


def replace_table(df: DataFrame, name: str, path: str | None = None, keep: int = 2, folder: str | None = None) -> None:
    """Create the table if needed and replace its rows.

    The rows go to a new folder below ``path`` (or the warehouse), and the table
    then points there: a failed write leaves the old rows in place, and ``df`` may
    read the table that it replaces.  Of the versions that this process wrote the
    newest ``keep`` stay; those of earlier processes are never removed.  A table
    whose columns change is dropped and created anew, in two steps.  With a
    ``folder`` from :func:`write_version`, the rows of ``df`` are there already.
    """
    spark = df.sparkSession
    folder = folder or write_version(df, name, path)
    columns = lambda schema: [(f.name, f.dataType) for f in schema]
    if spark.catalog.tableExists(name) and columns(spark.table(name).schema) == columns(df.schema):
        spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION {_literal(folder)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
        spark.catalog.createTable(name, path=folder, source="parquet", schema=df.schema)
    now_at(spark, name, folder, keep)


def part_of(key: str, parts: int) -> Column:
    """The part in which rows with this ``key`` lie."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def create_divided_table(df: DataFrame, name: str, key: str, parts: int = 64, path: str | None = None) -> None:
    """Create a table of ``df`` that is divided into ``parts`` by a hash of ``key``.

    It has the column ``part`` besides those of ``df``.  As many parts as give
    each some gigabytes keep small writes cheap.
    """
    spark = df.sparkSession
    base = _base(spark, name, path)
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(
        f"CREATE TABLE {quoted(name)} ({columns}, {PART} INT) USING parquet PARTITIONED BY ({PART}) "
        f"LOCATION {_literal(f'{base}/unused')} TBLPROPERTIES ({_literal(_PARTS_PROPERTY)} = '{parts}', 'skein.base' = {_literal(base)})"
    )
    replace_parts(df, name, key, list(range(parts)))


def _property(spark: SparkSession, name: str, key: str) -> str:
    return spark.sql(f"SHOW TBLPROPERTIES {quoted(name)} ({_literal(key)})").first()["value"]


def parts_of(spark: SparkSession, name: str) -> int:
    """Into how many parts a table is divided."""
    return int(_property(spark, name, _PARTS_PROPERTY))


def replace_parts(df: DataFrame, name: str, key: str, parts: list[int], keep: int = 2) -> None:
    """Replace these ``parts`` of a divided table with the rows of ``df``, which lie in them; files of other parts stay.

    ``df`` may read the table.  Each part changes in one step.  After a crash in
    between, some parts are new and others old, and the same write can be repeated.
    """
    spark = df.sparkSession
    rows = df.withColumn(PART, part_of(key, parts_of(spark, name))).hint("rebalance", PART)
    folder = _written_folder(rows, _property(spark, name, "skein.base"), [PART])
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {quoted(name)}").collect()}
    filled = {r[0] for r in spark.read.schema(rows.schema).parquet(folder).select(PART).distinct().collect()}
    for part in parts:
        place = _literal(f"{folder}/{PART}={part}")
        if f"{PART}={part}" in known:
            spark.sql(f"ALTER TABLE {quoted(name)} PARTITION ({PART} = {part}) SET LOCATION {place}")
        elif part in filled:
            spark.sql(f"ALTER TABLE {quoted(name)} ADD PARTITION ({PART} = {part}) LOCATION {place}")
        else:
            continue
        now_at(spark, (name, part), f"{folder}/{PART}={part}", keep)
