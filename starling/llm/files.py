"""Files that tasks write and read themselves in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URL or plain absolute path, and the path in it."""
    return fs.FileSystem.from_uri(url)


@contextmanager
def new_file(folder: str, name: str) -> Iterator:
    """A stream to ``folder/name``, which appears only once it is complete.

    A task that runs again, or twice at a time, replaces the file by an equal one.
    """
    filesystem, path = open_filesystem(folder)
    filesystem.create_dir(path, recursive=True)
    unfinished = f"{path}/_{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(unfinished, compression=None) as out:
        yield out
    filesystem.move(unfinished, f"{path}/{name}")
