"""The warehouse: ten Parquet catalog tables, their loads, surrogate ids and the star model.

Tables are external Parquet tables whose data lives in versioned folders
under the warehouse root.  Writes that replace a table go to a new version
folder and then repoint the table, so a job that fails midway leaves the
table as it was, and a repeated write yields the same contents.

A table declared with partition columns is a view over its current version, a
catalog table with one folder per partition.  A merge rewrites only the
partitions that hold a merged key or receive an incoming row, registers a new
version that shares every other partition's folder, and switches the view to
it in one catalog step.

When versions are kept, a partition may consist of several pieces, each written by one
merge. A merge that changes little of a partition adds a piece with the changed rows and
lists their keys as replaced; a version is then a view that leaves out replaced rows.
Kept versions so share nearly all they have in common.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from urllib.parse import unquote
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from portolan.operators.cleaning import conform
from portolan.operators.identity import assign_ids, current_max_id
from portolan.operators.lookup import MAX_BROADCAST_ROWS, bounded_broadcast, has_at_most
from portolan.operators.quality import duplicate_keys, require_rows
from portolan.schemas import LABEL_SHEET_TABLES, WAREHOUSE_BY_NAME, WAREHOUSE_TABLES, WarehouseTable
from portolan.session import work_folder

log = logging.getLogger(__name__)

# Property of a partitioned table's view that names the catalog table of its current version.
CURRENT_VERSION = "portolan.current_version"
# Properties of a version: its number, and the version that it replaced.
VERSION_NUMBER, REPLACED_VERSION = "portolan.version_number", "portolan.replaced_version"
# Properties of a version made of pieces: the catalog tables of its rows and of the keys replaced since.
PIECES, REPLACED_KEYS = "portolan.pieces", "portolan.replaced_keys"
# Column of these tables: the number of the version whose merge wrote the row.
WRITTEN_BY = "written_by"
# How folders and the catalog write a partition value that is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Label tables and the column names their code and label take.
LABEL_COLUMNS: dict[str, tuple[str, str]] = {
    "address_code": ("code_id", "state"),
    "port_code": ("code_id", "port"),
    "country_residence_code": ("code_id", "country"),
    "flight_mode": ("id", "mode"),
    "visatype": ("id", "v_type"),
    "flag_meaning": ("id", "description"),
}


def table_columns(table: WarehouseTable) -> T.StructType:
    """Stored columns of a table: the surrogate ``id`` first when it has one."""
    fields = list(table.schema.fields)
    if table.surrogate_id:
        fields = [T.StructField("id", T.LongType(), True)] + fields
    return T.StructType(fields)


def create_table_sql(database: str, table: WarehouseTable, location: str) -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in table_columns(table).fields)
    partitioned = ""
    if table.partition_by:
        partitioned = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in table.partition_by) + ")"
    return (f"CREATE TABLE IF NOT EXISTS `{database}`.`{table.name}` ({cols}) USING parquet{partitioned} "
            f"LOCATION '{location}'")


def _partition_spec(columns: Sequence[str], values: Sequence[str]) -> str:
    """A partition spec such as ``arrival_year='2016', arrival_month='4'``; the catalog casts
    each text value to its column's type."""
    def literal(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return ", ".join(f"`{c}`={literal(v)}" for c, v in zip(columns, values))


def partition_values(path: str, columns: Sequence[str]) -> tuple[str, ...]:
    """Partition values (as text) named by the ``column=value`` segments of a path."""
    parts = dict(seg.split("=", 1) for seg in path.split("/") if "=" in seg)
    return tuple(unquote(parts[c]) for c in columns)


def _in_partitions(columns: Sequence[str], partitions: Sequence[tuple]) -> Column:
    """Whether a row lies in one of the partitions, given by their values."""
    return reduce(Column.__or__, [reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(columns, values)])
                                  for values in partitions], F.lit(False))


def _plain_path(folder: str) -> str:
    """A folder without the differing ways to write its file system."""
    return re.sub(r"^file:/+", "/", folder)


def _with_print(rows: DataFrame) -> DataFrame:
    """Rows with two hashes of all their columns."""
    # Hashing skips nulls, so each value goes with whether it is there.
    values = [c for name in rows.columns for c in (F.col(name), F.col(name).isNull())]
    return rows.select("*", F.struct(F.xxhash64(*values), F.hash(*values)).alias("_print"))


class Warehouse:
    """Ten warehouse tables in one catalog database rooted at a shared folder.

    With ``keep_versions``, merges into partitioned tables leave the versions they replace
    readable until :meth:`expire_versions`.
    """

    def __init__(self, spark: SparkSession, database: str, root: str, keep_versions: bool = False):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        self.keep_versions = keep_versions
        self.locations: dict[str, str] = {}  # where this run put the tables it replaced
        self._made: dict[str, set[str]] = {}  # folders of partitions this run wrote, by the version folder they are in
        self._places: dict[str, Mapping[tuple[str, ...], str]] = {}  # folders of the pieces this run registered, by their catalog table

    # Table management -----------------------------------------------------------------

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def version_table(self, name: str) -> str:
        """The catalog table that holds a table's rows: its current version if it is partitioned."""
        return self._properties(name).get(CURRENT_VERSION, name)

    def _properties(self, name: str) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}

    def _switch(self, name: str, version: str) -> None:
        """Make a version the contents of a partitioned table, in one catalog step."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ('{CURRENT_VERSION}' = '{version}') "
                       f"AS SELECT * FROM {self.qualified(version)}")

    def _create_partitioned(self, table: WarehouseTable) -> None:
        version = f"{table.name}__{uuid.uuid4().hex[:12]}"
        self.spark.sql(create_table_sql(self.database, replace(table, name=version), f"{self.root}/{table.name}/{version}"))
        self._switch(table.name, version)

    def create_tables(self, tables=WAREHOUSE_TABLES, locations: Mapping[str, str] | None = None) -> DataFrame:
        """Create the tables if absent, in order; the first failure stops the run.

        A table named in ``locations`` is registered on the data already there.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_db'")
        rows = []
        for table in tables:
            existed = self.spark.catalog.tableExists(f"{self.database}.{table.name}")
            if not table.partition_by:
                location = (locations or {}).get(table.name, f"{self.root}/{table.name}/v-initial")
                self.spark.sql(create_table_sql(self.database, table, location))
            elif not existed:
                self._create_partitioned(table)
            rows.append((table.name, not existed))
        return self.spark.createDataFrame(rows, "table_name string, created boolean")

    def drop_tables(self, tables=WAREHOUSE_TABLES) -> DataFrame:
        """Drop the tables if present (their data folders are left to the storage lifecycle)."""
        rows = []
        for table in tables:
            existed = self.spark.catalog.tableExists(f"{self.database}.{table.name}")
            if existed and (version := self.version_table(table.name)) != table.name:
                self.spark.sql(f"DROP VIEW {self.qualified(table.name)}")
                self._drop_version(version)
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table.name)}")
            rows.append((table.name, existed))
        return self.spark.createDataFrame(rows, "table_name string, dropped boolean")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    # Writes -----------------------------------------------------------------------------

    def append(self, name: str, df: DataFrame) -> None:
        """Append by column name; a missing column or a column of another type fails before writing."""
        target = self.table(name).schema
        conformed = conform(df, target, strict_types=True)
        conformed.write.mode("append").saveAsTable(self.qualified(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's contents atomically: write a new version folder, then repoint the table."""
        target = self.table(name).schema
        conformed = conform(df, target)
        version = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        conformed.write.mode("overwrite").parquet(version)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{version}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        self.locations[name] = version

    def replace_with_ids(self, name: str, rows: DataFrame, continue_ids: bool = False) -> None:
        """Replace a table or, with ``continue_ids``, append to it, numbering new rows after the
        current largest id, in key order or, for a table declared so, in the order the rows are
        loaded. Appending leaves the files of earlier rows as they are."""
        table = WAREHOUSE_BY_NAME[name]
        if not table.surrogate_id:
            self.replace(name, rows)
            return
        order = table.key if table.ids_in_key_order else ()
        if continue_ids:
            rows = conform(rows, table.schema)
            self.append(name, assign_ids(rows, order, current_max_id(self.table(name))))
        else:
            self.replace(name, assign_ids(rows.select(*table.schema.fieldNames()), order, 0))

    def partition_columns(self, name: str) -> list[str]:
        version = self.version_table(name)
        stored = self._properties(version).get(PIECES, version)
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{stored}") if c.isPartition and c.name != WRITTEN_BY]

    def merge(self, name: str, incoming: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
              key: str | None = None, also_keys: DataFrame | None = None) -> None:
        """Merge incoming rows into a table with ``merge_fn(existing, incoming)``, copy-on-write.

        ``merge_fn`` may change only rows whose ``key`` is among the incoming rows or in
        ``also_keys``, and must be idempotent: an incoming row that the table holds already
        changes nothing.  An unpartitioned table is rewritten whole; a partitioned table
        (``key`` required) only in the partitions the merge can change.
        """
        partitions = self.partition_columns(name)
        if partitions:
            if key is None:
                raise ValueError("merging into a partitioned table needs the merge key")
            self._merge_partitions(name, incoming, merge_fn, key, partitions, also_keys)
            return
        existing = self.table(name)
        stored = [c for c in existing.columns if c != "id"]
        merged = merge_fn(existing.select(*stored), incoming.select(*stored))
        if "id" in existing.columns:
            merged = merged.withColumn("id", F.lit(None).cast("bigint"))
        self.replace(name, merged)

    def _merge_partitions(self, name: str, incoming: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
                          key: str, partitions: list[str], also_keys: DataFrame | None) -> None:
        """Rewrite only the partitions that hold a key to merge or receive an incoming row.

        The keys of the incoming rows are matched against the table's key and
        partition columns only.  The join carries no hint: adaptive execution
        broadcasts the incoming keys when their measured size is small and
        otherwise shuffles both sides on the key.  When few stored rows share a key
        with incoming ones, only these go through ``merge_fn`` and the others of
        their partitions are copied without a shuffle.  When many do, incoming rows
        that are stored already are left out first.  The partitions
        found are read with partition pruning, merged and written to a new
        version folder.  A new version is then registered with the written and
        the untouched partitions, and the table switches to it in one step, so
        a merge that fails anywhere leaves the table as it was.

        When versions are kept, only partitions that change much are rewritten; the
        others get a piece with the merged rows.
        """
        existing = self.table(name)
        stored = [c for c in existing.columns if c != "id"]
        incoming = incoming.select(*stored)
        previous = self.version_table(name)
        properties = self._properties(previous)
        number = int(properties.get(VERSION_NUMBER, 0)) + 1
        table = self.qualified(properties.get(PIECES, previous))
        pieces = [*partitions, WRITTEN_BY] if PIECES in properties else partitions
        in_pieces = self.keep_versions or PIECES in properties
        copied = replaced = None
        # The catalog's partition list: one row per partition, bounded by the partition count.
        listed = {partition_values(r[0], pieces) for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        if not listed:
            # An empty table: nothing to read back, and the partitions to point are those written.
            touched, rewritten, current = [], [], existing.select(*stored)
        else:
            # Finding the partitions and merging read the incoming rows twice; staging them once
            # in the shared checkpoint folder makes both passes see the same rows, so no month
            # is written without having been read back first, whatever the incoming plan.
            incoming = self._staged(incoming)
            held = self._held_keys(existing, incoming, key, partitions, also_keys)
            few = has_at_most(held, MAX_BROADCAST_ROWS)
            if not few and also_keys is None:
                incoming = self._staged(self._not_stored(incoming, existing.select(*stored), key))
                held = self._held_keys(existing, incoming, key, partitions, also_keys)
                few = has_at_most(held, MAX_BROADCAST_ROWS)
            touched = [tuple(r) for r in held.select(*partitions).union(incoming.select(*partitions))
                       .distinct().collect()]
            if not touched:
                return
            rewritten = touched
            current = existing.where(_in_partitions(partitions, touched)).select(*stored)
            if few:
                if PIECES in properties:
                    rewritten = self._much_changed(properties[PIECES], held.select(*partitions).union(incoming.select(*partitions)))
                    replaced = held.where(~_in_partitions(partitions, rewritten)).select(key).distinct()
                keys = F.broadcast(held.select(key).distinct())
                current = current.join(keys, key, "left_semi").select(*stored)
                copied = existing.where(_in_partitions(partitions, rewritten)).join(keys, key, "left_anti").select(*stored)
        # Each partition is written by as few tasks as its size allows.
        merged = merge_fn(current, incoming).hint("rebalance", *partitions)
        if copied is not None:
            merged = merged.unionByName(copied)
        version = f"{name}__{uuid.uuid4().hex[:12]}"
        root = f"{self.root}/{name}/{version}"
        folder = f"{root}/rows" if in_pieces else root
        merged.write.partitionBy(*partitions).parquet(folder)
        # Taken from the list of files: finding them through the rows would read all that was written.
        holders = {file.rsplit("/", 1)[0] for file in self.spark.read.schema(merged.schema).parquet(folder).inputFiles()}
        written = {partition_values(holder, partitions): holder for holder in holders}
        gone = {tuple(NULL_PARTITION if v is None else str(v) for v in values) for values in rewritten}
        if not in_pieces:
            gone |= set(written)
        places = {v: self._partition_location(table, pieces, v) for v in listed if v[:len(partitions)] not in gone}
        self._made[root] = set(written.values())
        numbered = {VERSION_NUMBER: str(number), REPLACED_VERSION: previous}
        if in_pieces:
            # Partitions of a table that kept no versions before count as older than all pieces.
            places = {(*v, "0")[:len(partitions) + 1]: place for v, place in places.items()}
            places |= {(*v, str(number)): place for v, place in written.items()}
            self._register_pieces(version, existing.schema, partitions, places, key, replaced, properties.get(REPLACED_KEYS), numbered)
        else:
            self._register(version, existing.schema, partitions, places | written, numbered)
        self._switch(name, version)
        if not self.keep_versions:
            self._drop_version(previous)

    def _register(self, name: str, schema: T.StructType, partitions: Sequence[str], places: Mapping[tuple[str, ...], str],
                  properties: Mapping[str, str] | None = None) -> None:
        """Create a catalog table over the folders of its partitions."""
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
        self.spark.sql(create_table_sql(self.database, WarehouseTable(name, schema, (), False, tuple(partitions)), f"{self.root}/_catalog/{name}") +
                       (f" TBLPROPERTIES ({listed})" if listed else ""))
        if places:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD " + " ".join(
                f"PARTITION ({_partition_spec(partitions, v)}) LOCATION '{place}'" for v, place in places.items()))

    def _register_pieces(self, version: str, schema: T.StructType, partitions: list[str], places: dict[tuple[str, ...], str],
                         key: str, replaced: DataFrame | None, earlier: str | None, properties: dict[str, str]) -> None:
        """Create a version as a view over its pieces without the rows replaced since they were written."""
        rows, keys, root = f"{version}_rows", f"{version}_replaced", f"{self.root}/{version.rsplit('__', 1)[0]}/{version}"
        self._register(rows, T.StructType([*schema.fields, T.StructField(WRITTEN_BY, T.IntegerType())]), [*partitions, WRITTEN_BY], places)
        self._places[self.qualified(rows)] = places
        properties = properties | {PIECES: rows}
        lists = {}
        if earlier:
            table = self.qualified(earlier)
            lists = {v: self._partition_location(table, [WRITTEN_BY], v) for v in
                     [partition_values(r[0], [WRITTEN_BY]) for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()]}
        if replaced is not None and not replaced.isEmpty():
            replaced.write.parquet(f"{root}/replaced")
            self._made[root].add(f"{root}/replaced")
            lists[(properties[VERSION_NUMBER],)] = f"{root}/replaced"
        # A list matters only while an older piece is in use.
        oldest = min((int(v[-1]) for v in places), default=0)
        lists = {v: place for v, place in lists.items() if int(v[0]) > oldest}
        columns = ", ".join(f"r.`{c}`" for c in schema.names)
        query = f"{columns} FROM {self.qualified(rows)} r"
        if lists:
            self._register(keys, T.StructType([schema[key], T.StructField(WRITTEN_BY, T.IntegerType())]), [WRITTEN_BY], lists)
            self._places[self.qualified(keys)] = lists
            properties[REPLACED_KEYS] = keys
            hint = "/*+ BROADCAST(k) */ " if has_at_most(self.table(keys), MAX_BROADCAST_ROWS) else ""
            query = f"{hint}{query} LEFT ANTI JOIN {self.qualified(keys)} k ON r.`{key}` = k.`{key}` AND r.{WRITTEN_BY} < k.{WRITTEN_BY}"
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        self.spark.sql(f"CREATE VIEW {self.qualified(version)} TBLPROPERTIES ({listed}) AS SELECT {query}")

    def _much_changed(self, pieces: str, merging: DataFrame) -> list[tuple]:
        """The partitions to rewrite for the rows to merge, given by their partition values: those
        where all but the largest piece, with these rows, come to half of that piece or more.

        So a row is copied a few times at most, however many merges there are.
        """
        # One row per piece and per partition.
        stored: dict[tuple, list[int]] = {}
        for *values, _, n in self.table(pieces).groupBy(*merging.columns, WRITTEN_BY).count().collect():
            stored.setdefault(tuple(values), []).append(n)
        found = []
        for *values, n in merging.groupBy(*merging.columns).count().collect():
            sizes = stored.get(tuple(values), [0])
            if 2 * (n + sum(sizes) - max(sizes)) >= max(sizes):
                found.append(tuple(values))
        return found

    def _drop_version(self, version: str) -> None:
        """Take a version out of the catalog; its files stay."""
        if not self.spark.catalog.tableExists(f"{self.database}.{version}"):
            return
        properties = self._properties(version)
        for part in (PIECES, REPLACED_KEYS):
            if part in properties:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(properties[part])}")
        self.spark.sql(f"DROP {'VIEW' if PIECES in properties else 'TABLE'} IF EXISTS {self.qualified(version)}")

    def _staged(self, rows: DataFrame) -> DataFrame:
        """Rows written to the shared checkpoint folder and read from there."""
        folder = work_folder(self.spark, "merge")
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def _not_stored(self, incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
        """Incoming rows that no stored row equals; only keys and hashes of the rows are shuffled to find them."""
        incoming = _with_print(incoming)
        new = self._staged(incoming.select(key, "_print").join(_with_print(stored).select(key, "_print"), [key, "_print"], "left_anti").distinct())
        return incoming.join(bounded_broadcast(new, has_at_most(new, MAX_BROADCAST_ROWS)), [key, "_print"], "left_semi").drop("_print")

    def _held_keys(self, existing: DataFrame, incoming: DataFrame, key: str, partitions: list[str],
                   also_keys: DataFrame | None) -> DataFrame:
        """Key and partition of each stored row that a merge may change."""
        keys = incoming.select(key) if also_keys is None else incoming.select(key).union(also_keys.select(key))
        keys = keys.where(F.col(key).isNotNull()).distinct()
        return self._staged(existing.select(key, *partitions).join(keys, key, "left_semi"))

    def versions(self, name: str) -> dict[int, str]:
        """Catalog tables of the versions of a partitioned table that can be read, newest first."""
        found: dict[int, str] = {}
        version = self.version_table(name)
        while version and self.spark.catalog.tableExists(f"{self.database}.{version}"):
            properties = self._properties(version)
            found[int(properties.get(VERSION_NUMBER, 0))] = version
            version = properties.get(REPLACED_VERSION)
        return found

    def expire_versions(self, name: str, keep: int = 3) -> tuple[int, int]:
        """Delete stored data that none of the newest ``keep`` versions uses; files and bytes deleted.

        Versions share the folders of partitions that a merge left alone, so a folder goes only
        when no kept version reads it. Files go before the versions are dropped, oldest first:
        after a stop midway the next call finds the rest. Only folders that this warehouse
        object wrote are deleted.
        """
        if keep < 1:
            raise ValueError("the current version can't expire")
        known = self.versions(name)
        numbers = sorted(known, reverse=True)
        used = {unquote(file.rsplit("/", 1)[0]) for n in numbers[:keep] for file in self.spark.table(self.qualified(known[n])).inputFiles()}
        used = {_plain_path(folder) for folder in used}
        files = size = 0
        for version in [known[n] for n in reversed(numbers[keep:])]:
            root = f"{self.root}/{name}/{version}"
            made = self._made.get(root, set())
            unused = {folder for folder in made if _plain_path(unquote(folder)) not in used}
            for folder in [root] if made and unused == made else sorted(unused):
                n, length = self._delete(folder)
                files, size = files + n, size + length
            self._made[root] = made - unused
            self._drop_version(version)
        log.info("%s: %d files of expired versions deleted, %d bytes", name, files, size)
        return files, size

    def _delete(self, folder: str) -> tuple[int, int]:
        """Delete a folder that this object wrote; its files and bytes, none if it is gone already."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        store = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(path):
            return 0, 0
        content = store.getContentSummary(path)
        counts = content.getFileCount(), content.getLength()
        store.delete(path, True)
        return counts

    def replace_partition(self, name: str, values: Mapping[str, str], rows: DataFrame) -> None:
        """Replace the rows of one partition of a partitioned table, leaving the others untouched.

        The rows go to a new folder, to which the partition then points in one step.
        """
        if PIECES in self._properties(self.version_table(name)):
            raise ValueError("a partition of a table with kept versions changes by merges only")
        table = self.qualified(self.version_table(name))
        folder = f"{self.root}/{name}/p-{uuid.uuid4().hex[:12]}"
        stored = [c for c in self.table(name).columns if c not in values]
        rows.select(*stored).write.parquet(folder)
        spec = _partition_spec(list(values), list(values.values()))
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{folder}'")
        self.spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{folder}'")

    def _partition_location(self, table: str, columns: Sequence[str], values: tuple[str, ...]) -> str:
        if place := self._places.get(table, {}).get(values):
            return place
        described = self.spark.sql(f"DESCRIBE FORMATTED {table} PARTITION ({_partition_spec(columns, values)})")
        return next(r["data_type"] for r in described.collect() if r["col_name"] == "Location")

    def row_counts(self, tables=WAREHOUSE_TABLES) -> DataFrame:
        parts = [self.table(t.name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t.name).alias("table_name"), "rows")
                 for t in tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def label_rows(labels: DataFrame, table_name: str) -> DataFrame:
    """One label table in its warehouse column names and types."""
    code_col, label_col = LABEL_COLUMNS[table_name]
    schema = WAREHOUSE_BY_NAME[table_name].schema
    rows = labels.where(F.col("table_name") == F.lit(table_name)).select(
        F.col("code").alias(code_col), F.col("label").alias(label_col))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_label_tables(wh: Warehouse, labels: DataFrame) -> None:
    """Write the six label tables as concurrent jobs; they share only the label frame."""
    names = list(LABEL_SHEET_TABLES.values())
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        for future in [pool.submit(wh.replace_with_ids, n, label_rows(labels, n)) for n in names]:
            future.result()


def stored_labels(wh: Warehouse) -> DataFrame:
    """The six label tables as one frame (table_name, code, label)."""
    parts = [wh.table(name).select(F.lit(name).alias("table_name"), F.col(code).cast("string").alias("code"),
                                   F.col(label).alias("label")) for name, (code, label) in LABEL_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


class LoadInterrupted(RuntimeError):
    """Raised to stop a load after a named step (used to exercise resuming)."""


# Steps of the full load, in order.  The five loads are independent of each other.
LOAD_STEPS = ("create_tables", "load_immigration", "load_demographic", "load_airport_code",
              "load_global_temperature", "load_labels", "assign_ids", "star_model")


# Tables whose data each step may move.
STEP_TABLES: dict[str, tuple[str, ...]] = {
    "load_immigration": ("immigration",), "load_demographic": ("demographic",), "load_airport_code": ("airport_code",),
    "load_global_temperature": ("global_temperature",), "load_labels": tuple(LABEL_SHEET_TABLES.values()),
    "assign_ids": tuple(t.name for t in WAREHOUSE_TABLES if t.surrogate_id),
}
PROGRESS_SCHEMA = "run bigint, step string, locations map<string,string>"


class FullLoad:
    """The whole load with a durable record of finished steps, so a rerun resumes.

    Each load writes its table's new version with ids assigned in the same
    pass (one write per table).  ``assign_ids`` then verifies that every id
    table numbers its rows 1..n without gaps, renumbering a table only when
    it does not.  Steps are recorded after they finish, with the folders of the
    tables they wrote.  A rerun, also in a new process, registers the tables on
    those folders and goes on with the missing steps; every step is safe to
    repeat.  Once a run has finished all steps, the next one loads everything
    anew and replaces the earlier contents.
    """

    def __init__(self, warehouse: Warehouse, sources: Mapping[str, Callable[[], DataFrame]],
                 star_builder: Callable[[Warehouse], DataFrame]):
        self.wh = warehouse
        self.sources = sources
        self.star_builder = star_builder
        self.spark = warehouse.spark
        self.progress_path = f"{warehouse.root}/_progress"

    def _progress(self) -> list[dict]:
        """Finished steps of all runs, oldest first, each with where it put the tables it wrote."""
        try:
            done = self.spark.read.schema(PROGRESS_SCHEMA).json(f"{self.progress_path}/*/*").collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return []
            raise
        return sorted((r.asDict() for r in done), key=lambda r: (r["run"], LOAD_STEPS.index(r["step"])))

    def _record(self, run: int, step: str) -> None:
        places = {t: self.wh.locations[t] for t in STEP_TABLES.get(step, ()) if t in self.wh.locations}
        (self.spark.createDataFrame([(run, step, places)], PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite")
         .json(f"{self.progress_path}/run-{run:06}/{step}"))

    def _load(self, name: str) -> None:
        df = self.sources[name]()
        require_rows(df, f"cleaned {name}")
        self.wh.replace_with_ids(name, df)

    def _load_labels(self) -> None:
        write_label_tables(self.wh, self.sources["labels"]())

    def _verify_ids(self) -> None:
        """Check in one job that every id table numbers its rows 1..n; renumber any that does not.

        Ids are marked in one small bitmap per 32,768 of them, so only bitmaps are shuffled.
        """
        id_tables = [t for t in WAREHOUSE_TABLES if t.surrogate_id]
        stats = None
        for table in id_tables:
            marks = self.wh.table(table.name).groupBy(F.bitmap_bucket_number("id").alias("bucket")).agg(
                F.count(F.lit(1)).alias("n"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("id"))).alias("d"),
                F.min("id").alias("lo"), F.max("id").alias("hi"))
            part = marks.agg(F.lit(table.name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                             F.sum("d").alias("d"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
            stats = part if stats is None else stats.unionByName(part)
        for row in stats.collect():
            ok = row["n"] == 0 or (row["n"] == row["d"] and row["lo"] == 1 and row["hi"] == row["n"])
            if not ok:
                df = self.wh.table(row["table_name"])
                self.wh.replace_with_ids(row["table_name"], df.drop("id").checkpoint(eager=True))

    def run(self, stop_after: str | None = None) -> DataFrame:
        progress = self._progress()
        run = max((r["run"] for r in progress), default=1)
        done = {r["step"] for r in progress if r["run"] == run}
        if done.issuperset(LOAD_STEPS):
            run, done = run + 1, set()
        places = {t: place for r in progress for t, place in (r["locations"] or {}).items()}
        actions: dict[str, Callable[[], object]] = {
            "create_tables": lambda: self.wh.create_tables(locations=places),
            "load_immigration": lambda: self._load("immigration"),
            "load_demographic": lambda: self._load("demographic"),
            "load_airport_code": lambda: self._load("airport_code"),
            "load_global_temperature": lambda: self._load("global_temperature"),
            "load_labels": self._load_labels,
            "assign_ids": self._verify_ids,
            "star_model": lambda: self.star_builder(self.wh),
        }
        # Tables are re-registered on every run, so a new session finds them again.
        self._step("create_tables", actions, run, done, stop_after, always=True)
        pending = [s for s in LOAD_STEPS if s.startswith("load_") and s not in done]
        if stop_after in pending:
            # Run loads one at a time up to the requested stop, so the stop point is exact.
            for step in pending:
                self._step(step, actions, run, done, stop_after)
        elif pending:
            # The five loads share no frames: run them as concurrent Spark jobs.
            with ThreadPoolExecutor(max_workers=len(pending)) as pool:
                for future in [pool.submit(self._step, step, actions, run, done, None) for step in pending]:
                    future.result()
        for step in ("assign_ids", "star_model"):
            self._step(step, actions, run, done, stop_after, always=(step == "star_model"))
        counts = self.wh.row_counts()
        for row in counts.collect():
            log.info("%s: %d rows", row["table_name"], row["rows"])
        return counts

    def _step(self, step: str, actions, run: int, done: set[str], stop_after: str | None, always: bool = False) -> None:
        if step in done and not always:
            return
        actions[step]()
        new = step not in done
        if new:
            self._record(run, step)
        if new and stop_after == step:
            raise LoadInterrupted(f"stopped after {step}")


def loaded_key_report(wh: Warehouse, tables=WAREHOUSE_TABLES) -> DataFrame:
    """Null and repeated values of each loaded table's declared key and surrogate id.

    One row per table, key column and value that is null or held by more than
    one row.  Each check is a partial aggregate over one column, so a hot key
    costs one row per map task before the shuffle.
    """
    parts = []
    for table in tables:
        columns = list(table.key) + (["id"] if table.surrogate_id else [])
        df = wh.table(table.name)
        for column in columns:
            found = duplicate_keys(df, F.col(column).cast("string"), table.name)
            parts.append(found.select("table_name", F.lit(column).alias("key_column"), "key_value", "occurrences"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
