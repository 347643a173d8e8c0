"""File access for Python workers, where the Hadoop FileSystem API is unavailable."""

from __future__ import annotations

import json
import os
import posixpath
import re
import uuid
from contextlib import suppress
from urllib.parse import quote

from pyarrow import Buffer, NativeFile, fs, memory_map

ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*|(?=/))")


def resolve_path(path: str, working_directory: str | None) -> str:
    """Resolve a path with no scheme against the working directory and its file system, as Spark does."""
    if not working_directory or SCHEME.match(path):
        return path
    return (
        SCHEME.match(working_directory)[0]
        if path.startswith("/")
        else f"{working_directory}/"
    ) + path


class Folder:
    """A directory at a local path or Hadoop-style URI, accessed through Arrow. File names are relative to it."""

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")
        scheme, separator, location = self.uri.partition("://")
        if self.uri.startswith("file:"):
            self._files, self._root = fs.LocalFileSystem(), "/" + self.uri.removeprefix(
                "file:"
            ).lstrip("/")
        elif separator:
            arrow_uri = (
                f"{ARROW_SCHEMES.get(scheme, scheme)}://{quote(location, safe='/:@')}"
            )
            self._files, self._root = fs.FileSystem.from_uri(arrow_uri)
        else:
            self._files, self._root = fs.LocalFileSystem(), os.path.abspath(self.uri)

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries in ``directory``, or an empty list if it does not exist."""
        file_infos = self._files.get_file_info(
            fs.FileSelector(self._path(directory), allow_not_found=True)
        )
        return sorted(
            info.base_name
            for info in file_infos
            if not info.base_name.startswith((".", "_"))
        )

    def exists(self, name: str) -> bool:
        return self._files.get_file_info(self._path(name)).type != fs.FileType.NotFound

    def make_directory(self, directory: str) -> None:
        self._files.create_dir(self._path(directory))

    def create(self, name: str) -> NativeFile:
        """Open a new file for writing."""
        self.make_directory(posixpath.dirname(name))
        return self._files.open_output_stream(self._path(name))

    def read_json(self, name: str) -> dict:
        with self._files.open_input_stream(self._path(name)) as stream:
            return json.loads(stream.read())

    def open(self, name: str) -> NativeFile:
        """Open a file for random-access reads."""
        return self._files.open_input_file(self._path(name))

    def map(self, name: str) -> Buffer:
        """Return a file's bytes, memory-mapped on a local file system and read in full otherwise."""
        with (memory_map if self._is_mounted else self._files.open_input_file)(
            self._path(name)
        ) as file:
            return file.read_buffer()

    def publish(self, name: str, content: bytes | Buffer) -> None:
        """Write a file atomically, so readers never see partial content."""
        self._files.move(self._draft(name, content), self._path(name))

    def publish_json(self, name: str, content: dict) -> None:
        self.publish(name, _encode_json(content))

    def claim_json(self, name: str, content: dict) -> dict:
        """Write a JSON file if it does not exist, and return the stored content.

        A hard link ensures that only one concurrent writer succeeds. Stores without hard links have a short
        race window between the existence check and the write.
        """
        temp_path = self._draft(name, _encode_json(content))
        if self._is_mounted:
            with suppress(OSError):
                os.link(temp_path, self._path(name))
        if self.exists(name):
            self._files.delete_file(temp_path)
        else:
            self._files.move(temp_path, self._path(name))
        return self.read_json(name)

    @property
    def _is_mounted(self) -> bool:
        return isinstance(self._files, fs.LocalFileSystem)

    def _draft(self, name: str, content: bytes | Buffer) -> str:
        temp_name = posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}")
        with self.create(temp_name) as stream:
            stream.write(content)
        return self._path(temp_name)

    def _path(self, name: str) -> str:
        return posixpath.join(self._root, name)


def is_reachable(uri: str) -> bool:
    """Return whether ``uri`` exists and Arrow can access it. Some file systems are supported only by Hadoop."""
    try:
        return Folder(uri).exists("")
    except (OSError, ValueError):
        return False


def open_file(uri: str) -> NativeFile:
    folder, _, name = uri.rpartition("/")
    return Folder(folder).open(name)


def _encode_json(content: dict) -> bytes:
    return json.dumps(content, separators=(",", ":")).encode()
