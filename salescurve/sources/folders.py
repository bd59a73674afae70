"""Folder listing and small text file I/O on any Hadoop-compatible file system."""

from contextlib import closing
from itertools import chain

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(self._conf)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the names of the files and subfolders, without recursing."""
        if not self._files.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read the leading decompressed bytes of this file, or of the folder's first data file."""
        matches = self._files.globStatus(self._path) or ()
        for entry in chain.from_iterable(
            self._files.listStatus(status.getPath()) for status in matches
        ):
            path = entry.getPath()
            if (
                entry.isFile()
                and entry.getLen()
                and not path.getName().startswith(("_", "."))
            ):
                codec = self._hadoop.io.compress.CompressionCodecFactory(
                    self._conf
                ).getCodec(path)
                raw_stream = self._files.open(path)
                with closing(
                    codec.createInputStream(raw_stream) if codec else raw_stream
                ) as stream:
                    return bytes(stream.readNBytes(num_bytes))
        return b""

    def read_text(self, name: str) -> str:
        """Return the contents of a file, or an empty string if it does not exist."""
        path = self._path.suffix(f"/{name}")
        if not self._files.exists(path):
            return ""
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a file with the given text."""
        stream = self._files.create(self._path.suffix(f"/{name}"), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
