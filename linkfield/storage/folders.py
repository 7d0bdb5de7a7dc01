"""Folder operations and atomic writes on any Hadoop-compatible file system.

Output is staged, moved into place, and then committed by writing a manifest. Object stores move
files one at a time, so readers rely only on the manifest, never on the folder name or ``_SUCCESS``.
"""

from __future__ import annotations

import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

Location = str | os.PathLike

MANIFEST_FILE = "_manifest.json"
# Marks a folder as written by this library, whether or not its move completed.
STAGING_MARKER = "_DRAFTED"
SETTINGS_FILE = "_settings.json"


class Folder:
    """A location given as a local path or as a URI such as ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def _parent(self) -> Folder:
        return Folder(self.spark, posixpath.dirname(self.path) or ".")

    @property
    def _draft_label(self) -> str:
        # The leading underscore hides uncommitted output from Spark's readers.
        return "_draft-" + posixpath.basename(self.path).replace("=", "-")

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_finished(self) -> bool:
        """Return whether the folder has a manifest and at least as many other files as it records."""
        manifest = self.read_note(MANIFEST_FILE)
        return manifest is not None and self._file_count() > manifest["files"]

    def is_torn(self) -> bool:
        """Return whether the folder is partial output from an interrupted commit."""
        if not self.exists() or self.is_finished():
            return False
        staging_glob = (
            self._parent / f"{re.escape(self._draft_label)}-{'[0-9a-f]' * 32}"
        )
        return (self / STAGING_MARKER).exists() or bool(
            self._files.globStatus(staging_glob._location)
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def new_subfolder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subfolder without creating it."""
        return ManagedFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield a staging folder and commit it to this path if the block succeeds.

        Existing output is never overwritten. Partial output is moved to a hidden sibling folder.
        """
        self._set_aside_if_torn()
        with self._drafting() as staging:
            yield staging
            (staging / STAGING_MARKER)._write(b"")
        self._write_manifest()

    @contextmanager
    def publishing_partitions(self) -> Iterator[Folder]:
        """Yield a staging folder for a partitioned write, then commit each partition separately."""
        staging_root = self.new_subfolder("_draft")
        try:
            yield staging_root
            for name in staging_root.names():
                if "=" in name:
                    with (self / name).publishing() as staging:
                        (staging_root / name)._move_to(staging)
        finally:
            staging_root.remove()

    def write_note(self, name: str, value: Any) -> None:
        """Store a small value, such as a fitted model, as a JSON file in the folder."""
        with (self / name)._drafting() as staging:
            staging._write(json.dumps(value).encode())

    def read_note(self, name: str) -> Any:
        """Return the JSON value stored by ``write_note``, or None if the file does not exist."""
        json_file = self / name
        if not json_file.exists():
            return None
        stream = self._files.open(json_file._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _write(self, content: bytes) -> None:
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _move_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise FileExistsError(
                f"{target.path} was written by another run in the meantime"
            )

    @contextmanager
    def _drafting(self) -> Iterator[Folder]:
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        staging = self._parent.new_subfolder(self._draft_label)
        try:
            yield staging
        except BaseException:
            staging.remove()
            raise
        staging._move_to(self)

    def _set_aside_if_torn(self) -> None:
        if self.is_torn():
            self._move_to(self._parent / f"_torn-{uuid.uuid4().hex}")

    def _write_manifest(self) -> None:
        self.write_note(MANIFEST_FILE, {"files": self._file_count()})

    def _file_count(self) -> int:
        return self._files.getContentSummary(self._location).getFileCount()


class ManagedFolder(Folder):
    """A uniquely named folder created by this run. The library never deletes any other folder."""

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield the folder itself. It is private to this run, so no staging is needed."""
        yield self

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)


def require_complete_input(spark: SparkSession, source: Location) -> str:
    """Return the input path, or raise ``ValueError`` if it is partial output from an earlier job."""
    folder = Folder(spark, source)
    if folder._files.isDirectory(folder._location) and folder.is_torn():
        raise ValueError(
            f"{folder.path} is incomplete; run the job that writes it again"
        )
    return os.fspath(source)


def init_job_folder(spark: SparkSession, path: Location, **settings: Any) -> Folder:
    """Initialize and return the output folder of a restartable job.

    The first run records its settings there. A run with different settings is rejected, since it
    would otherwise reuse the completed stages of a different job.
    """
    folder = Folder(spark, path)
    requested_settings = json.loads(json.dumps(settings, default=os.fspath))
    stored_settings = folder.read_note(SETTINGS_FILE)
    if stored_settings is None:
        folder.write_note(SETTINGS_FILE, requested_settings)
    elif stored_settings != requested_settings:
        raise FileExistsError(
            f"{folder.path} holds a run with {stored_settings}, not with {requested_settings}"
        )
    return folder
