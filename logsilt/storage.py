"""File operations for local disks, HDFS and object stores that can run inside Spark tasks."""

import errno
import io
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import copy
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?)?(?P<path>.*)",
    re.DOTALL,
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def normalize_uri(location: str) -> str:
    """Normalize a URI to ``scheme://authority/path``. A location without a scheme is returned unchanged."""
    scheme, authority, path = _URI_PATTERN.fullmatch(location).groups()
    return f"{scheme}://{authority or ''}{path.rstrip('/')}" if scheme else location


def get_uri_path(uri: str) -> str:
    """Return a URI's path, without its scheme and authority."""
    return _URI_PATTERN.fullmatch(uri)["path"]


class Folder:
    """A directory that Spark addresses by ``uri`` and tasks access through Arrow file systems.

    Methods take paths relative to the directory. Instances can be serialized to executors.
    """

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")
        scheme, authority, self.path = _URI_PATTERN.fullmatch(self.uri).groups()
        if scheme in (None, "file"):
            self._files, self._base = fs.LocalFileSystem(), self.path
        else:
            self._files, bucket = fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
            )
            self._base = bucket.rstrip("/") + self.path
        self._other_stores: dict[str, Folder] = {}

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> "Folder":
        """Resolve ``location`` as Spark does, using the default file system if it has no scheme."""
        if _URI_PATTERN.fullmatch(location)["scheme"]:
            return cls(location)
        default_fs = spark.sql("SET fs.defaultFS").first()["value"]
        if default_fs.startswith("file:"):
            return cls(f"file:{posixpath.abspath(location)}")
        if not location.startswith("/"):
            raise ValueError(f"{location!r} must be an absolute path or a URI")
        return cls(default_fs.rstrip("/") + location)

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def child(self, path: str) -> "Folder":
        return self._with_paths(lambda base: f"{base}/{path}")

    def parent(self) -> "Folder":
        return self._with_paths(lambda base: base.rpartition("/")[0])

    def uri_of(self, path: str) -> str:
        return path if "://" in path else f"{self.uri}/{path}"

    def locate(self, path: str) -> tuple["Folder", str]:
        """Resolve a relative path or a URI from ``normalize_uri`` to a (folder, relative path) pair."""
        if "://" not in path:
            return self, path
        store_uri = path.removesuffix(get_uri_path(path))
        if store_uri not in self._other_stores:
            self._other_stores[store_uri] = Folder(store_uri)
        return self._other_stores[store_uri], get_uri_path(path)[1:]

    def exists(self, path: str = "") -> bool:
        return self._files.get_file_info(self._at(path)).type != fs.FileType.NotFound

    def entries(
        self, path: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield (path, file info) for each entry, including hidden ones. A missing directory yields nothing."""
        selector = fs.FileSelector(
            self._at(path), allow_not_found=True, recursive=recursive
        )
        for info in self._files.get_file_info(selector):
            yield info.path[len(self._base) + 1 :], info

    def open(self, path: str) -> BinaryIO:
        return io.BufferedReader(self._files.open_input_file(self._at(path)), 1 << 20)

    @contextmanager
    def create(self, path: str) -> Iterator[BinaryIO]:
        """Write a file atomically, via a temporary file that is moved to ``path`` on success."""
        parent = posixpath.dirname(path)
        temp_path = self._at(posixpath.join(parent, f".{uuid.uuid4().hex}.tmp"))
        self.make(parent)
        try:
            with self._files.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                yield stream
        except BaseException:
            if self._files.get_file_info(temp_path).is_file:
                self._files.delete_file(temp_path)
            raise
        self._files.move(temp_path, self._at(path))

    def touch(self, path: str) -> None:
        self.make(posixpath.dirname(path))
        self._files.open_output_stream(self._at(path), compression=None).close()

    def make(self, path: str) -> None:
        self._files.create_dir(self._at(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file; either path may be a normalized URI. Across file systems, copy it and keep the source."""
        (source_store, source), (target_store, target) = self.locate(
            source
        ), self.locate(target)
        target_store.make(posixpath.dirname(target))
        try:
            if source_store._files.equals(target_store._files):
                source_store._files.move(
                    source_store._at(source), target_store._at(target)
                )
                return
        except OSError as error:
            if error.errno != errno.EXDEV:
                raise
        with source_store.open(source) as input_stream, target_store.create(
            target
        ) as output_stream:
            shutil.copyfileobj(input_stream, output_stream)

    def _with_paths(self, transform: Callable[[str], str]) -> "Folder":
        folder = copy(self)
        folder.uri, folder.path, folder._base = map(
            transform, (self.uri, self.path, self._base)
        )
        return folder

    def _at(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} could lead outside {self.uri}")
        return f"{self._base}/{path}" if path else self._base


class Scratch:
    """A randomly named temporary subdirectory, created and removed only by this instance."""

    def __init__(self, parent: Folder, prefix: str):
        self._parent = parent
        self.path = f"{prefix}/{uuid.uuid4().hex}"
        self.uri = parent.uri_of(self.path)
        parent.make(self.path)

    def remove(self) -> None:
        self._parent._files.delete_dir(self._parent._at(self.path))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.remove()
