"""Shared storage access for Python tasks, which cannot use Spark's readers and writers."""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a fully qualified Hadoop path to a PyArrow file system and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


@dataclass(frozen=True)
class Journal:
    """A persistent cache of expensive text results, each written immediately to its own file."""

    system: fs.FileSystem
    folder: str

    @classmethod
    def at(cls, path: str) -> Journal:
        return cls(*resolve_arrow_path(path))

    def get(self, key: str) -> str | None:
        """Return the text cached under ``key``, or None if it is missing or partially written."""
        try:
            with self.system.open_input_stream(
                f"{self.folder}/{key[:2]}/{key}.json"
            ) as file:
                return json.loads(file.read())
        except (FileNotFoundError, json.JSONDecodeError):
            return None

    def put(self, key: str, text: str) -> None:
        self.system.create_dir(f"{self.folder}/{key[:2]}")
        with self.system.open_output_stream(
            f"{self.folder}/{key[:2]}/{key}.json"
        ) as file:
            file.write(json.dumps(text).encode())
