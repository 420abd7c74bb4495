"""Binary files that tasks write to and read from storage that the whole cluster shares."""

from __future__ import annotations

from pyarrow import NativeFile, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def create(folder: str, suffix: str, number: int = 0) -> tuple[str, NativeFile]:
    """A new file in ``folder`` and its path.

    The name holds the task attempt, so a repeated task writes files of its
    own; the ones that count are those named in the rows that the task returns.
    """
    task = TaskContext.get()
    path = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}-{number:04d}{suffix}"
    store, inside = fs.FileSystem.from_uri(path)
    store.create_dir(inside.rpartition("/")[0], recursive=True)
    return path, store.open_output_stream(inside, compression=None)


def open_file(path: str) -> NativeFile:
    """An existing file, open for reading at any position."""
    store, inside = fs.FileSystem.from_uri(path)
    return store.open_input_file(inside)


def spread(files: DataFrame) -> DataFrame:
    """``files`` (a row for each ``path``) dealt out so that about each file has a task of its own.

    The number is given because Spark would otherwise put such short rows
    into one task, which would then read all files.
    """
    return files.repartitionByRange(max(1, files.count()), "path")
