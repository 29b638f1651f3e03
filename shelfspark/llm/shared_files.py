"""Binary files that tasks write to and read from a shared folder.

Any folder that Arrow's file systems open will do: a mounted path, HDFS or an
object store. A file appears under its name only when it is complete, so a
task that is run again leaves no half-written file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import BinaryIO

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path on it."""
    uri = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder
    return fs.FileSystem.from_uri(uri)


def write_file(folder: str, name: str, write: Callable[[BinaryIO], object]) -> object:
    """Let ``write`` fill a new file; returns what it returns."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    hidden = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(hidden) as out:
        result = write(out)
    system.move(hidden, f"{path}/{name}")
    return result


def read_file(folder: str, name: str) -> BinaryIO:
    """A readable, seekable file."""
    system, path = open_folder(folder)
    return system.open_input_file(f"{path}/{name}")
