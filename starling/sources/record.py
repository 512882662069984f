"""A record of where a warehouse's tables lie, kept next to their files.

A session's catalog may be gone tomorrow; the files are not. Every change of a
table adds a numbered state to the record: which folder holds each table and
which partitions lie elsewhere. A new session finds all tables in the latest
state, and an earlier state can be brought back as a whole. A state is a few
lines of JSON, written under another name and then moved into place, so it is
either there in full or not at all.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


class Files:
    """Small files and folder listings on any file system that Spark reads."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str) -> tuple:
        where = self._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self._conf), where

    def names(self, folder: str) -> list[str]:
        """What lies directly in a folder; nothing if it is missing."""
        fs, where = self._at(folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []

    def read(self, path: str) -> str:
        fs, where = self._at(path)
        stream = fs.open(where)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new(self, folder: str, name: str, text: str) -> None:
        """Writes ``folder/name``, which must not exist yet."""
        fs, unfinished = self._at(f"{folder}/_{name}.{uuid.uuid4().hex}")
        stream = fs.create(unfinished)
        stream.write(bytearray(text.encode()))
        stream.close()
        _, where = self._at(f"{folder}/{name}")
        if fs.exists(where) or not fs.rename(unfinished, where):
            raise FileExistsError(f"{folder}/{name}")

    def remove_folder(self, folder: str) -> None:
        fs, where = self._at(folder)
        fs.delete(where, True)


@dataclass
class Place:
    """Where one table lies: its folder, and partitions that lie elsewhere by value.

    A table that shows part of others has a ``query`` over them and no folder.
    """

    path: str
    partition_by: list[str] = field(default_factory=list)
    schema: dict | None = None
    moved: dict[str, str] = field(default_factory=dict)
    query: str | None = None

    def folders(self) -> list[str]:
        return [] if self.query else [self.path, *self.moved.values()]


@dataclass
class State:
    """All tables at one time (microseconds since 1970), and what the state was saved for."""

    number: int
    saved_at: int
    tables: dict[str, Place]
    note: str | None = None


_STATE = re.compile(r"(\d{12})\.json")


class TableRecord:
    """The numbered states under ``root``.

    Of several writers that add the same number, one succeeds and the others
    get a ``FileExistsError``, as far as the file system refuses to rename onto
    an existing file.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.files = Files(spark)
        self.folder = f"{root}/_tables"

    def numbers(self) -> list[int]:
        return [int(m[1]) for m in map(_STATE.fullmatch, self.files.names(self.folder)) if m]

    def read(self, number: int) -> State:
        saved = json.loads(self.files.read(f"{self.folder}/{number:012}.json"))
        return State(number, saved["saved_at"], {t: Place(**p) for t, p in saved["tables"].items()}, saved["note"])

    def latest(self) -> State | None:
        numbers = self.numbers()
        return self.read(numbers[-1]) if numbers else None

    def add(self, state: State) -> None:
        saved = {"saved_at": state.saved_at, "note": state.note, "tables": {t: vars(p) for t, p in state.tables.items()}}
        self.files.write_new(self.folder, f"{state.number:012}.json", json.dumps(saved))
