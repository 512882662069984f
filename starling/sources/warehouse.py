"""A catalog schema whose tables are republished by repointing.

Parquet tables cannot be updated in place and a plan may not overwrite the
files it reads. A new table state is therefore written to a fresh folder
and the catalog entry is moved to it afterwards. Readers see either the old
or the new files, never a half-written folder, and the old files stay
untouched so a failed run can simply be rerun.

Each change is also noted in a record under the warehouse's root, from which
another session registers the same tables again and earlier states are
restored.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starling.sources.record import Place, State, TableRecord
from starling.sources.tables import empty_rows, write_parquet


def quoted(text: str) -> str:
    """Text as it stands between single quotes in SQL."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


_NEXT, _FIRST = "__next", "__first"


class Version(NamedTuple):
    """One write of a table; times in microseconds since 1970, ``unused_since`` None while in use."""

    path: str
    at: int
    published: bool
    unused_since: int | None


class UnrecordedFiles(RuntimeError):
    """A folder holds files, but no record says which tables they are."""


class Warehouse:
    """Tables of one catalog schema whose files live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.record = TableRecord(spark, self.root)
        self.state = self.record.latest() or State(0, 0, {})
        self.written: set[str] = set()
        self._recording = True
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")

    @classmethod
    def open(cls, spark: SparkSession, root: str, schema: str | None = None) -> Warehouse:
        """The warehouse kept at ``root``, with every table as its last run left it.

        An empty or missing folder gives an empty warehouse. Files without a
        record are refused: they would otherwise be taken for no tables. With a
        ``schema`` of its own, a run sees its tables alone until they are recorded.
        """
        root = root.rstrip("/")
        wh = cls(spark, root, schema or f"kept_{hashlib.md5(root.encode()).hexdigest()[:12]}")
        if not wh.state.number and wh.record.files.names(root):
            raise UnrecordedFiles(f"{root} holds files but no record of its tables")
        wh._register_all()
        return wh

    def _register_all(self) -> None:
        """Makes the catalog show exactly the tables of the current state."""
        for row in self.spark.sql(f"SHOW TABLES IN `{self.schema}`").collect():
            if row.tableName not in self.state.tables:
                self._drop(row.tableName)
        # Tables that show part of others come after those.
        for table, place in sorted(self.state.tables.items(), key=lambda t: t[1].query is not None):
            if place.query:
                self._show_query(table, place.query)
                continue
            schema = T.StructType.fromJson(place.schema) if place.schema else None
            self._show(table, place.path, place.partition_by or None, schema)
            if place.moved:
                self._move_partitions(table, place.partition_by[0], place.moved)

    def _note(self, tables: dict[str, Place], at: int | None = None, note: str | None = None) -> None:
        at = time.time_ns() // 1000 if at is None else at
        if not self._recording:
            self.state = State(self.state.number, at, tables, note)
            return
        state = State(self.state.number + 1, at, tables, note)
        self.record.add(state)
        self.state = state

    @contextmanager
    def one_change(self) -> Iterator[None]:
        """Records all table changes made inside as a single new state, at the end.

        Raises ``FileExistsError`` if another writer has recorded a state since
        this warehouse was opened; then none of the changes are recorded. If that
        is known at the start already, nothing inside is done.
        """
        if self.record.numbers()[-1:] > [self.state.number]:
            raise FileExistsError(f"{self.root} has changed since state {self.state.number}")
        self._recording = False
        try:
            yield
        finally:
            self._recording = True
        self._note(self.state.tables, note=self.state.note)

    def snapshot(self, note: str) -> int:
        """Saves the current state under its own number, to be restored later."""
        self._note(self.state.tables, note=note)
        return self.state.number

    def restore(self, number: int) -> None:
        """Brings back all tables as they were in state ``number``.

        The record changes in one step and the catalog follows. If that is cut
        off, opening the warehouse or restoring again finishes it.
        """
        self._note(self.record.read(number).tables, note=f"restored {number}")
        self._register_all()

    def name(self, table: str) -> str:
        return f"`{self.schema}`.`{table}`"

    def exists(self, table: str) -> bool:
        """True if the table is there, after finishing a swap that was cut off."""
        if self._known(table):
            return True
        if self._known(f"{table}{_NEXT}"):
            self._rename(f"{table}{_NEXT}", table)
            return True
        return False

    def _known(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema}.{table}")

    def _kind(self, table: str) -> str:
        return "VIEW" if self.spark.catalog.getTable(f"{self.schema}.{table}").tableType == "VIEW" else "TABLE"

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(f"ALTER {self._kind(old)} {self.name(old)} RENAME TO {self.name(new)}")

    def _drop(self, table: str) -> None:
        self.spark.sql(f"DROP {self._kind(table)} {self.name(table)}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def read_or_empty(self, table: str, schema: T.StructType) -> DataFrame:
        """The table, or an empty frame of the same shape when it is missing."""
        if self.exists(table):
            return self.table(table)
        return empty_rows(self.spark, schema)

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise LookupError(table)

    def attach(
        self, table: str, path: str, schema: T.StructType | None = None, partition_by: list[str] | None = None
    ) -> None:
        """Register existing Parquet data as the table, if it is not registered.

        With ``schema`` the columns are declared rather than inferred, so a
        partition column keeps its type whatever values its folders hold.
        """
        self._attach(table, path, schema, partition_by)
        if table not in self.state.tables:
            self._note({**self.state.tables, table: Place(path, partition_by or [], schema and schema.jsonValue())})

    def _attach(self, table: str, path: str, schema: T.StructType | None, partition_by: list[str] | None) -> None:
        columns = ""
        if schema is not None:
            columns = " (" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
        partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)}{columns} USING parquet{partitioned} LOCATION '{quoted(path)}'"
        )

    def register(self, table: str, path: str) -> None:
        """Make ``table`` point at ``path``: create it, or repoint it if it points elsewhere.

        Running it again with the same path changes nothing.
        """
        if not self.exists(table):
            self.attach(table, path)
            return
        if self.location(table).removeprefix("file:").rstrip("/") != path.removeprefix("file:").rstrip("/"):
            self.repoint(table, path, self.partition_columns(table) or None)

    def new_version_path(self, table: str, at: int | None = None) -> str:
        """A new folder for the table, named by its time in microseconds."""
        path = f"{self.root}/{table}/v{time.time_ns() // 1000 if at is None else at:d}-{uuid.uuid4().hex[:8]}"
        self.written.add(path)
        return path

    def publish(self, table: str, df: DataFrame, partition_by: list[str] | None = None, at: int | None = None, gathered: bool = False) -> DataFrame:
        """Write ``df`` to a new folder, then point the table at it.

        ``at`` dates the version; the current time otherwise. Rows ``gathered`` by
        partition already are not shuffled again.
        """
        path = self.new_version_path(table, at)
        write_parquet(df, path, partition_by, gathered=gathered)
        self.repoint(table, path, partition_by, df.schema, at)
        return self.table(table)

    def publish_queries(self, queries: dict[str, str]) -> None:
        """Makes tables show the results of queries over other tables, all in one state.

        The queries write ``{schema}`` for the schema of the tables they read. The record
        changes in one step and the catalog follows, as in ``restore``.
        """
        self._note({**self.state.tables, **{t: Place("", query=q) for t, q in queries.items()}})
        for table, query in queries.items():
            self._show_query(table, query)

    def _show_query(self, table: str, query: str) -> None:
        text = query.replace("{schema}", f"`{self.schema}`")
        if not self.exists(table) or self._kind(table) == "VIEW":
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} AS {text}")
            return
        self._drop_unfinished(f"{table}{_NEXT}")
        self.spark.sql(f"CREATE VIEW {self.name(table + _NEXT)} AS {text}")
        self._drop(table)
        self._rename(f"{table}{_NEXT}", table)

    def _drop_unfinished(self, table: str) -> None:
        if self._known(table):
            self._drop(table)

    def versions(self, table: str) -> list[Version]:
        """Every folder written for the table, oldest first, and when it fell out of use.

        A published folder is unused from the moment the table no longer shows
        any of it; one that was never published, from its own time.
        """
        shown: dict[str, tuple[int, int | None]] = {}
        for number in self.record.numbers():
            state = self.record.read(number)
            current = {self._version_of(table, f) for f in state.tables[table].folders()} if table in state.tables else set()
            for path, (since, until) in shown.items():
                if path not in current and until is None:
                    shown[path] = (since, state.saved_at)
            shown |= {path: (shown.get(path, (state.saved_at,))[0], None) for path in current}
        out = []
        for name in self.record.files.names(f"{self.root}/{table}"):
            path, at = f"{self.root}/{table}/{name}", int(name[1:].split("-")[0])
            out.append(Version(path, at, path in shown, shown[path][1] if path in shown else at))
        return sorted(out, key=lambda v: v.at)

    def _version_of(self, table: str, folder: str) -> str:
        """The folder of one write that a table's or a partition's place belongs to."""
        own = f"{self.root}/{table}/"
        return own + folder.removeprefix(own).split("/")[0] if folder.startswith(own) else folder

    def remove_unused(self, table: str, before: int) -> tuple[list[Version], list[Version]]:
        """Deletes the table's versions that fell out of use before a time.

        Only folders that this object wrote itself are deleted. Returns those, and
        the unused ones of earlier runs, which are left to whoever owns the storage.
        """
        unused = [v for v in self.versions(table) if v.unused_since is not None and v.unused_since < before]
        own = [v for v in unused if v.path in self.written]
        for version in own:
            self.record.files.remove_folder(version.path)
            self.written.discard(version.path)
        return own, [v for v in unused if v not in own]

    def partition_columns(self, table: str) -> list[str]:
        if not self.exists(table):
            return []
        return [c.name for c in self.spark.catalog.listColumns(f"{self.schema}.{table}") if c.isPartition]

    def publish_partitions(self, table: str, df: DataFrame, column: str, values: list, one_file: bool = False, gathered: bool = False) -> DataFrame:
        """Replace only the partitions ``column = v`` for ``v`` in ``values``.

        ``df`` holds the complete new rows of exactly those partitions, and
        each of them has at least one row. They are written to a fresh
        folder; each existing partition is then moved to its new subfolder
        and new partitions are added. Every other partition keeps its files,
        so the cost follows the batch, not the table. With ``one_file`` each
        partition becomes a single file; ``gathered`` is as in ``publish``.
        """
        path = self.new_version_path(table)
        write_parquet(df, path, [column], one_file=one_file, gathered=gathered)
        moved = {str(int(v)): f"{path}/{column}={int(v)}" for v in values}
        self._move_partitions(table, column, moved)
        place = self.state.tables[table]
        self._note({**self.state.tables, table: Place(place.path, place.partition_by, place.schema, {**place.moved, **moved})})
        return self.table(table)

    def _move_partitions(self, table: str, column: str, places: dict[str, str]) -> None:
        existing = {
            r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        }
        added = []
        for v, where in sorted(places.items()):
            spec = f"{column}={v}"
            if v in existing:
                self.spark.sql(f"ALTER TABLE {self.name(table)} PARTITION ({spec}) SET LOCATION '{quoted(where)}'")
            else:
                added.append(f"PARTITION ({spec}) LOCATION '{quoted(where)}'")
        if added:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {' '.join(added)}")
        self.spark.catalog.refreshTable(f"{self.schema}.{table}")

    def repoint(
        self,
        table: str,
        path: str,
        partition_by: list[str] | None = None,
        schema: T.StructType | None = None,
        at: int | None = None,
    ) -> None:
        """Make the table show the data at ``path``, and note that in the record."""
        self._show(table, path, partition_by, schema)
        place = Place(path, partition_by or [], schema.jsonValue() if schema is not None and partition_by else None)
        self._note({**self.state.tables, table: place}, at)

    def _show(self, table: str, path: str, partition_by: list[str] | None, schema: T.StructType | None) -> None:
        """Points the catalog entry at ``path``.

        A partitioned table, or the successor of one, is registered in full under another name before
        it takes the old one's place, so a run stopped at any point leaves
        the old table, the new one, or a swap that ``exists`` finishes.
        """
        replaced = self.exists(table)
        if replaced and not partition_by and self._kind(table) == "TABLE" and not self.partition_columns(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{quoted(path)}'")
            self.spark.catalog.refreshTable(f"{self.schema}.{table}")
            return
        if schema is not None and partition_by:
            # Partition columns go last in a partitioned table's declared schema.
            rest = [f for f in schema.fields if f.name not in partition_by]
            last = [schema[c] for c in partition_by]
            schema = T.StructType(rest + last)
        if not replaced and not partition_by:
            self._attach(table, path, None, None)
            self.spark.catalog.refreshTable(f"{self.schema}.{table}")
            return
        # Only a successor of an existing table may be taken up by ``exists``.
        new = f"{table}{_NEXT if replaced else _FIRST}"
        self._drop_unfinished(new)
        self._attach(new, path, schema, partition_by)
        if partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(new)}")
        if replaced:
            self._drop(table)
        self._rename(new, table)
        self.spark.catalog.refreshTable(f"{self.schema}.{table}")
