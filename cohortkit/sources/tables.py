"""Table maintenance on Parquet: namespaces, external tables, create-as-select, inserts,
column changes and merges by versioned rewrites, and month-by-month appends.

Parquet tables cannot be updated in place, so every change writes a complete new
version into its own folder and then repoints the catalog entry
(``ALTER TABLE .. SET LOCATION``).  Readers of the previous version are unaffected,
and a rewrite that fails leaves the previous version current and readable.  Old
versions are left in place.  One writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _checked_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a non-empty folder or a file."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    if not fs.getFileStatus(p).isDirectory():
        return True
    return len(fs.listStatus(p)) > 0


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create the working database; repeating it is harmless."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_checked_name(name)}")


def table_location(spark: SparkSession, table: str) -> str:
    """Current storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_checked_name(table)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"table {table} has no location")


def _unregister(spark: SparkSession, table: str) -> None:
    """Drop a previous registration of ``table``; only external tables (whose files are
    left untouched by the drop) may be replaced."""
    if not spark.catalog.tableExists(table):
        return
    kind = spark.catalog.getTable(table).tableType
    if kind != "EXTERNAL":
        raise ValueError(f"{table} is a {kind.lower()} table; refusing to replace it")
    spark.sql(f"DROP TABLE {table}")


def register_external_table(
    spark: SparkSession,
    table: str,
    path: str,
    declared: T.StructType | None = None,
    compression: str = "snappy",
) -> DataFrame:
    """Bind ``table`` to the Parquet files at ``path``.

    Declared columns get the declared types; columns present in the files but not
    declared are carried through with their footer types.  A repeated run replaces the
    registration (the files are never touched), so there is always exactly one.
    """
    _checked_name(table)
    footer = spark.read.option("mergeSchema", "true").parquet(path).schema  # later files may bring columns
    if declared is None:
        schema = footer
    else:
        declared_names = {f.name.lower() for f in declared.fields}
        schema = T.StructType(
            list(declared.fields) + [f for f in footer.fields if f.name.lower() not in declared_names]
        )
    _unregister(spark, table)
    spark.catalog.createTable(table, path=path, source="parquet", schema=schema, compression=compression)
    return spark.table(table)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:05d}"


def _versions(spark: SparkSession, root: str, complete: bool = False) -> list[int]:
    """Numbers of the versions under ``root``, or of those whose writing has ended."""
    found = sorted(int(n[1:]) for n in list_folders(spark, root) if re.fullmatch(r"v\d{5}", n))
    return [v for v in found if not complete or path_has_data(spark, f"{version_path(root, v)}/_SUCCESS")]


def save_table(
    df: DataFrame,
    root: str,
    table: str | None = None,
    overwrite: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Save ``df`` as Snappy Parquet, the next version under ``root``, and read it back.

    With ``table`` that version is also registered in the catalog.  A table that exists
    (without a name: a complete version under ``root``) is replaced only when ``overwrite``
    is given; otherwise the call fails.  Nothing is deleted, so readers of the version
    before go on undisturbed.  What a stopped run left behind is passed over: a rerun with
    the same arguments leaves one complete current copy.
    """
    spark = df.sparkSession
    taken = spark.catalog.tableExists(_checked_name(table)) if table else bool(_versions(spark, root, complete=True))
    if taken and not overwrite:
        raise FileExistsError(f"{table or root} holds data; pass overwrite=True to replace it")
    path = version_path(root, max(_versions(spark, root), default=0) + 1)
    df.write.mode("errorifexists").option("compression", "snappy").partitionBy(*partition_by).parquet(path)
    if table is not None:
        _unregister(spark, table)
        spark.catalog.createTable(table, path=path, source="parquet", compression="snappy")
    return spark.read.parquet(path)


def ensure_table(df: DataFrame, root: str, table: str, overwrite: bool = False) -> DataFrame:
    """The finished ``table``, or ``df`` saved as such; with ``overwrite`` always the latter.

    For jobs that a stop may interrupt anywhere: a complete version that wasn't registered
    yet is registered, and what was written in part is written anew.
    """
    spark = df.sparkSession
    held = _versions(spark, root, complete=True)
    if not overwrite and not spark.catalog.tableExists(_checked_name(table)) and held:
        spark.catalog.createTable(table, path=version_path(root, held[-1]), source="parquet", compression="snappy")
    if overwrite or not spark.catalog.tableExists(table):
        save_table(df, root, table, overwrite)
    return spark.table(table)


def register_deliveries(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Register the deliveries in ``folder``, one sub-folder of Parquet files each, as one table.

    Each delivery becomes a partition that points to its files (column ``delivery``), so
    registering it again adds nothing, and only new deliveries' files are looked into.
    Columns that these bring are added to the table, and are NULL in deliveries without
    them, in whatever order they come.  A column that changes its type is an error.
    """
    known = spark.catalog.tableExists(_checked_name(table))
    held = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()} if known else set()
    found = {name.removeprefix("delivery="): f"{folder.rstrip('/')}/{name}" for name in list_folders(spark, folder)}
    new = {name: path for name, path in found.items() if name not in held}
    for text in (*new, folder):
        if not re.fullmatch(r"[\w.:/=-]+", text):
            raise ValueError(f"not a plain name: {text!r}")
    if new:
        columns = spark.read.options(mergeSchema="true", recursiveFileLookup="true").parquet(*new.values()).schema.fields
        types = {f.name: f.dataType for f in spark.table(table).schema} if known else {}
        changed = [f.name for f in columns if types.get(f.name, f.dataType) != f.dataType]
        if changed:
            raise ValueError(f"columns of {table} with another type than before: {', '.join(changed)}")
        added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns if f.name not in types)
        if not known:
            spark.sql(f"CREATE TABLE {table} ({added}, delivery STRING) USING parquet PARTITIONED BY (delivery) LOCATION '{folder}'")
        elif added:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({added})")
        places = " ".join(f"PARTITION (delivery = '{name}') LOCATION '{path}'" for name, path in new.items())
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {places}")
    return spark.table(table)


def declare_table(spark: SparkSession, table: str, root: str, schema: T.StructType) -> DataFrame:
    """Declare an empty typed, updatable table: an empty version under ``root``."""
    return save_table(spark.createDataFrame([], schema), root, table)


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert rows matching columns by position (cast to the table's types).

    Appending twice stores the rows twice; ``overwrite`` replaces the content by a new
    version, so a rerun after a stop leaves exactly one copy.
    """
    spark = df.sparkSession
    target = spark.table(_checked_name(table)).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{table} has {len(target.fields)} columns, the rows have {len(df.columns)}")
    typed = df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)])
    if overwrite:
        rewrite_table(spark, table, typed)
    else:
        typed.write.insertInto(table)
        spark.catalog.refreshTable(table)


def add_column(spark: SparkSession, table: str, name: str, data_type: str) -> DataFrame:
    """Add a nullable column; existing rows read it as NULL."""
    _checked_name(name)
    if not re.fullmatch(r"[A-Za-z0-9_(), ]+", data_type):
        raise ValueError(f"not a plain type: {data_type!r}")
    spark.sql(f"ALTER TABLE {_checked_name(table)} ADD COLUMNS ({name} {data_type})")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _root_of(location: str) -> tuple[str, int]:
    m = re.match(r"^(.*)/v(\d{5})/?$", location)
    if not m:
        raise ValueError(f"{location} is not a version folder of an updatable table")
    return m.group(1), int(m.group(2))


def rewrite_table(spark: SparkSession, table: str, new_content: DataFrame) -> DataFrame:
    """Replace a versioned table's content in one rewrite.

    The new content is written completely into the next version folder, and only then
    is the table repointed; if writing fails, the catalog still points at the previous,
    complete version.
    """
    location = table_location(spark, table)
    root, current = _root_of(location)
    latest = max([current, *_versions(spark, _strip(root))])
    target = version_path(root, latest + 1)
    new_content.write.mode("errorifexists").option("compression", "snappy").parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _strip(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def update_column(spark: SparkSession, table: str, column: str, value: Column) -> DataFrame:
    """``UPDATE table SET column = value`` on every row, as one versioned rewrite."""
    current = spark.table(table)
    cols = [value.cast(current.schema[column].dataType).alias(column) if c == column else F.col(c) for c in current.columns]
    return rewrite_table(spark, table, current.select(*cols))


def merge_by_key(spark: SparkSession, table: str, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``table`` keyed by ``key``: matching rows are replaced,
    new keys inserted, other rows kept.  Re-running with the same updates changes
    nothing.  ``updates`` must hold at most one row per key."""
    current = spark.table(table)
    old, new = current.alias("old"), updates.select(*current.columns, F.lit(True).alias("_updated")).alias("new")
    same_key = [F.col(f"old.{k}") == F.col(f"new.{k}") for k in key]
    merged = old.join(new, same_key, "full")  # one join, so that the updates are computed once
    return rewrite_table(spark, table, merged.select(
        *(F.when(F.col("_updated"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in current.columns)))


class MonthlyAppender:
    """Grow a table one delivery month per commit, resumable after a stop.

    Pending months are written a few at a time, each time to a fresh folder
    ``data/<run>/_delivery=<month>/``, and then committed one by one in ascending order: an
    empty marker file ``commits/<month>.<run>`` says which folder holds a month.  Readers
    see only committed months, so what a stopped run wrote without committing never counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> dict[str, str]:
        """The folder of each committed month."""
        fs, p = _fs(self.spark, f"{self.root}/commits")
        names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []
        return {month: f"{self.root}/data/{run}/_delivery={month}" for month, run in (n.split(".") for n in names)}

    def committed(self) -> list[str]:
        return list(self._commits())

    def append(self, rows: DataFrame, month_column: str, months: Sequence[str], at_once: int = 12) -> list[str]:
        """Write the rows of ``months`` (those not committed yet), and commit each month.

        ``at_once`` months share a write job, so a stop costs the work of so many at most.
        """
        pending = sorted(set(months) - set(self.committed()))
        for month in pending:
            if not re.fullmatch(r"[0-9A-Za-z_-]+", month):
                raise ValueError(f"not a plain month label: {month!r}")
        for k in range(0, len(pending), at_once):
            run, group = uuid.uuid4().hex, pending[k : k + at_once]
            batch = rows.where(F.col(month_column).isin(group)).withColumn("_delivery", F.col(month_column))
            by_size(batch, "_delivery").write.option("compression", "snappy").partitionBy("_delivery").parquet(f"{self.root}/data/{run}")
            for month in group:
                fs, marker = _fs(self.spark, f"{self.root}/commits/{month}.{run}")
                fs.create(marker, False).close()
        return pending

    def read(self, schema: T.StructType) -> DataFrame:
        """The committed months' rows, under ``schema``."""
        present = [path for path in self._commits().values() if path_has_data(self.spark, path)]
        if not present:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*present)


def by_size(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` dealt out for a write partitioned by ``column``: rows of one value together,
    large values over several tasks, so that the number of files follows the data's size."""
    return rows.hint("rebalance", column)


def read_saved(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest complete version of a table saved under ``root``."""
    held = _versions(spark, root, complete=True)
    if not held:
        raise FileNotFoundError(f"{root} holds no complete version")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(root, held[-1]))
