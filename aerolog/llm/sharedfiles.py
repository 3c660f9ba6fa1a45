"""Binary files in the shared folder, written and read by tasks.

Paths are URIs (``file:``, ``hdfs:``, ``s3:``) or absolute paths. A task
writes each file under a name of its own; only files named by rows of
successful tasks are ever read, so a lost or repeated task leaves no trace in
the result.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def new_name(folder: str, suffix: str) -> str:
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def create(path: str):
    """Opens a new file for writing, with its folder."""
    system, place = locate(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return system.open_output_stream(place, compression=None)


def open_at(path: str):
    """Opens a file for reads at any place."""
    system, place = locate(path)
    return system.open_input_file(place)
