"""Layered table store on the session catalog with Parquet files.

Layers (bronze, silver, gold, logs) are catalog namespaces under one root
folder.  Every write first puts its files in a new folder that no table knows,
and then takes effect by one catalog statement.  A write that stops before it
changes nothing, and running it again gives the full result:

* ``append`` keeps each load as a partition of its own and adds it as a whole.
  Columns new to the table are added (older rows read NULL); a type change
  that could lose values is rejected before anything is written.
* ``merge_partitions`` makes a new version of a table from its untouched
  partitions and the rewritten ones; the table is a view that then moves to it.
* ``replace`` writes the new contents to a fresh folder and points the table at it.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

LAYER_COMMENTS = {
    "bronze": "raw order lines, appended unchanged",
    "silver": "clean order lines, one row per key",
    "gold": "marts rebuilt from the clean table",
    "logs": "audit trail of table loads",
}

# Partition column that names the load a row came with; reads leave it out.
LOAD = "_load"
# Property of a merged table's view: the table that holds its current version.
VERSION_PROPERTY = "ordermart.version"

# Lossless widenings not reported as drift: incoming -> stored.
LOSSLESS = {
    ("int", "bigint"), ("int", "double"), ("bigint", "double"),
    ("smallint", "int"), ("smallint", "bigint"), ("tinyint", "int"), ("float", "double"),
}


class SchemaConflict(ValueError):
    """An incoming column's type cannot be stored without loss."""


def type_name(t: DataType) -> str:
    return t.simpleString()


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_list(fields) -> str:
    return ", ".join(f"{quoted(f.name)} {type_name(f.dataType)}" for f in fields)


def widens(incoming: str, stored: str) -> bool:
    return incoming == stored or (incoming, stored) in LOSSLESS


def storable(incoming: str, stored: str) -> bool:
    """Whether an append takes a column: its type is the stored one, or it holds integers that a
    stored double represents exactly."""
    return incoming == stored or (stored == "double" and incoming in ("tinyint", "smallint", "int"))


class TableStore:
    """Tables of one deployment: ``<prefix>_<layer>.<table>`` under ``root``.

    Without a prefix each store gets a unique one, so stores opened in the
    same session never share a namespace.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix or f"ordermart_{uuid.uuid4().hex[:10]}"

    # Names and locations.

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def _new_location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/v-{uuid.uuid4().hex[:12]}"

    def ensure_layers(self, layers=tuple(LAYER_COMMENTS)) -> None:
        """Create the layer namespaces if absent, with their comments."""
        for layer in layers:
            comment = LAYER_COMMENTS.get(layer, layer).replace("'", "")
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)} "
                f"COMMENT '{comment}' LOCATION '{self.root}/{layer}'")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.table(self.name(layer, table)).drop(LOAD)

    def loads(self, layer: str, table: str) -> DataFrame:
        """Ids (load_id) of the loads that a table made by ``create`` or ``append`` holds."""
        held = self.spark.sql(f"SHOW PARTITIONS {self.name(layer, table)}")
        return held.select(F.split("partition", "=", 2)[1].alias("load_id"))

    def read_loads(self, layer: str, table: str, loads: list[str]) -> DataFrame:
        """Only the rows of the given loads; the others are not scanned."""
        return self.spark.read.table(self.name(layer, table)).filter(F.col(LOAD).isin(loads)).drop(LOAD)

    def location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        raise KeyError(self.name(layer, table))

    # Writes.

    def create(self, df: DataFrame, layer: str, table: str, load: str | None = None) -> None:
        """Create a table holding ``df`` as its first load; fails if it exists."""
        self.ensure_layers((layer,))
        load = load or uuid.uuid4().hex
        written = self._write_load(df, layer, table, load)
        self.spark.sql(f"CREATE TABLE {self.name(layer, table)} ({column_list(df.schema)}, {LOAD} STRING) "
                       f"USING parquet PARTITIONED BY ({LOAD}) LOCATION '{self._new_location(layer, table)}'")
        self._add_load(layer, table, load, written)

    def _write_load(self, df: DataFrame, layer: str, table: str, load: str) -> str:
        location = f"{self.root}/{layer}/{table}/load-{load}"
        df.write.parquet(location)
        return location

    def _add_load(self, layer: str, table: str, load: str, location: str) -> None:
        full = self.name(layer, table)
        self.spark.sql(f"ALTER TABLE {full} ADD PARTITION ({LOAD} = '{load}') LOCATION '{location}'")
        self.spark.catalog.refreshTable(full)

    def align(self, df: DataFrame, stored: StructType) -> tuple[DataFrame, list]:
        """Match ``df`` to a stored schema for appending.

        Returns the aligned frame (stored columns first, then new ones) and
        the new fields.  Raises :class:`SchemaConflict` for a lossy change.
        """
        incoming = {f.name: f for f in df.schema.fields}
        cols, conflicts = [], []
        for f in stored.fields:
            if f.name not in incoming:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
                continue
            new_t, old_t = type_name(incoming[f.name].dataType), type_name(f.dataType)
            if not storable(new_t, old_t):
                conflicts.append(f"{f.name}: {new_t} cannot be stored as {old_t}")
            cols.append(F.col(quoted(f.name)).cast(f.dataType).alias(f.name))
        if conflicts:
            raise SchemaConflict("; ".join(conflicts))
        stored_names = set(stored.fieldNames())
        added = [f for f in df.schema.fields if f.name not in stored_names]
        cols.extend(F.col(quoted(f.name)) for f in added)
        return df.select(*cols), added

    def append(self, df: DataFrame, layer: str, table: str, evolve: bool = True,
               load: str | None = None) -> list[str]:
        """Append rows as one load, creating the table if needed; returns names of added columns.

        Readers see all rows of the load or none.
        """
        if not self.exists(layer, table):
            self.create(df, layer, table, load)
            return []
        aligned, added = self.align(df, self.read(layer, table).schema)
        if added and not evolve:
            raise SchemaConflict(f"new columns {[f.name for f in added]} and evolve=False")
        load = load or uuid.uuid4().hex
        written = self._write_load(aligned, layer, table, load)
        if added:
            self.spark.sql(f"ALTER TABLE {self.name(layer, table)} ADD COLUMNS ({column_list(added)})")
        self._add_load(layer, table, load, written)
        return [f.name for f in added]

    def remove_rows(self, layer: str, table: str, gone: DataFrame, column: str) -> None:
        """Take rows whose ``column`` has a value of ``gone`` out of a table made by ``create`` or ``append``.

        Each load that holds such rows is written again without them and then switched; others stay.
        """
        full = self.name(layer, table)
        rows = self.spark.read.table(full)
        for load in [r[0] for r in rows.join(gone, column, "left_semi").select(LOAD).distinct().collect()]:
            kept = self.read_loads(layer, table, [load]).join(gone, column, "left_anti").select(*self.read(layer, table).columns)
            location = self._write_load(kept, layer, table, f"{load}-{uuid.uuid4().hex[:12]}")
            self.spark.sql(f"ALTER TABLE {full} PARTITION ({LOAD} = '{load}') SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(full)

    def replace(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace contents and schema: write a new version, then switch to it.

        With an unchanged schema the switch is one ``SET LOCATION``; a new
        schema re-creates the catalog entry over the new folder.
        """
        self.ensure_layers((layer,))
        full = self.name(layer, table)
        location = self._new_location(layer, table)
        df.write.format("parquet").save(location)
        if self.exists(layer, table):
            old = [(f.name, type_name(f.dataType)) for f in self.read(layer, table).schema.fields]
            new = [(f.name, type_name(f.dataType)) for f in df.schema.fields]
            if old == new and not self._partitioned(full):
                self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(full)
                return
            self.spark.sql(f"DROP TABLE {full}")
        self.spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{location}'")

    def _partitioned(self, full: str) -> bool:
        cols = self.spark.catalog.listColumns(full)
        return any(c.isPartition for c in cols)

    def create_partitioned(self, df: DataFrame, layer: str, table: str, column: str,
                           properties: dict[str, str] | None = None) -> None:
        """Create a table for merges, partitioned by the integer ``column``."""
        self.ensure_layers((layer,))
        self.publish(df.schema, layer, table, column, self._write_partitions(df, layer, table, column),
                     properties or {})

    def merge_partitions(self, df: DataFrame, layer: str, table: str, column: str) -> None:
        """Replace exactly the partitions present in ``df``, all at once; others stay as they are.

        ``df`` may read the partitions it replaces, and its new columns are added to the table.
        Stored columns keep their types.  Frames read before the merge still show the old version.
        """
        stored = {f.name: f.dataType for f in self.read(layer, table).schema.fields}
        df = df.select(*[F.col(quoted(c)).cast(stored[c]).alias(c) if c in stored else F.col(quoted(c))
                         for c in df.columns])
        kept = self.partition_folders(layer, table, column)
        written = self._write_partitions(df, layer, table, column)
        self.publish(df.schema, layer, table, column, kept | written, self._properties(layer, table))

    def partition_folders(self, layer: str, table: str, column: str) -> dict[int, str]:
        """The folder of each partition of a table for merges."""
        return self._folders(self.spark.read.table(self._properties(layer, table)[VERSION_PROPERTY]), column)

    def _folders(self, df: DataFrame, column: str) -> dict[int, str]:
        folders = {unquote(f).rsplit("/", 1)[0] for f in df.inputFiles()}
        return {int(f.rsplit(f"/{column}=", 1)[1]): f for f in folders if f"/{column}=" in f}

    def _write_partitions(self, df: DataFrame, layer: str, table: str, column: str) -> dict[int, str]:
        """Write one folder per value of ``column``, with a file there from each task that holds such rows.

        Rows stay where the last step left them: moving them once more would cost as much as the deduplication or
        join before."""
        location = self._new_location(layer, table)
        df.write.partitionBy(column).parquet(location)
        return self._folders(self.spark.read.schema(df.schema).parquet(location), column)

    def publish(self, schema: StructType, layer: str, table: str, column: str, folders: dict[int, str],
                properties: dict[str, str], without: str = "") -> str:
        """Make a table over partition folders and move the view ``table`` to it; return its name.

        ``without`` is an anti-join that hides some of its ``rows`` from readers of the view.
        """
        version = self.partitioned(schema, layer, table, column, folders)
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in {**properties, VERSION_PROPERTY: version}.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, table)} TBLPROPERTIES ({listed}) AS "
                       f"SELECT rows.* FROM {version} AS rows {without}")
        return version

    def partitioned(self, schema: StructType, layer: str, table: str, column: str, folders: dict[int, str]) -> str:
        """Make a new table over partition folders, named after ``table``; return its name."""
        version = f"{self.name(layer, table)}_v{uuid.uuid4().hex[:12]}"
        fields = [f for f in schema.fields if f.name != column]
        self.spark.sql(f"CREATE TABLE {version} ({column_list(fields)}, {column} INT) USING parquet "
                       f"PARTITIONED BY ({column}) LOCATION '{self._new_location(layer, table)}'")
        if folders:
            parts = " ".join(f"PARTITION ({column} = {v}) LOCATION '{f}'" for v, f in sorted(folders.items()))
            self.spark.sql(f"ALTER TABLE {version} ADD {parts}")
        return version

    def _properties(self, layer: str, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)}").collect()
        return {r.key: r.value for r in rows if r.key.startswith("ordermart.")}

    def get_property(self, layer: str, table: str, key: str) -> str | None:
        return self._properties(layer, table).get(key)

    def stage(self, df: DataFrame, label: str, by: str | None = None) -> DataFrame:
        """Write ``df`` once under the store's staging folder and read it back, with a folder for each value of ``by``.

        Later steps reuse the written rows instead of recomputing ``df``, and
        their lineage starts at the files, so a lost executor costs a re-read,
        not a recomputation from the raw input.
        """
        location = f"{self.root}/staging/{label}-{uuid.uuid4().hex[:12]}"
        writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
        writer.parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def analyze(self, layer: str, table: str) -> dict:
        """Compute and store table statistics; return row count and size in bytes."""
        full = self.get_property(layer, table, VERSION_PROPERTY) or self.name(layer, table)
        self.spark.sql(f"ANALYZE TABLE {full} COMPUTE STATISTICS")
        stats = None
        for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect():
            if r.col_name == "Statistics":
                stats = r.data_type
        size, rows = 0, 0
        if stats:
            for part in stats.split(","):
                words = part.split()
                if "bytes" in words:
                    size = int(words[0])
                if "rows" in words:
                    rows = int(words[0])
        return {"row_count": rows, "size_bytes": size}
