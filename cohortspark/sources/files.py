"""Small-file I/O on any file system accessible to the Spark session."""

from functools import partial

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around a folder's Hadoop file system, for listings, marker files, header lines and small documents."""

    def __init__(self, spark: SparkSession, folder: str):
        # Look up classes by fully qualified name, because Py4J searches the classpath for each package segment.
        self._class = partial(getattr, spark._jvm)
        self._settings, self._path = spark._jsc.hadoopConfiguration(), self._class(
            "org.apache.hadoop.fs.Path"
        )
        self._system = self._path(folder).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether `path` is an existing folder."""
        return self._system.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the sorted names in a folder, excluding those hidden from Spark; empty if the folder does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_line(self, path: str) -> str:
        """Read the first line of an optionally compressed UTF-8 file, stripping any BOM; empty if the file is empty."""
        codec_factory = self._class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        codec = codec_factory.getCodec(self._path(path))
        stream = self._system.open(self._path(path))
        try:
            if codec:
                stream = codec.createInputStream(stream)
            reader = self._class("java.io.BufferedReader")(
                self._class("java.io.InputStreamReader")(stream, "UTF-8")
            )
            return (reader.readLine() or "").removeprefix("\ufeff")
        finally:
            stream.close()

    def read(self, path: str) -> bytes:
        """Read the entire contents of a small file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes = b"", replace: bool = False) -> None:
        """Write a small file, failing if it already exists unless `replace` is true."""
        stream = self._system.create(self._path(path), replace)
        try:
            stream.write(content)
        finally:
            stream.close()
