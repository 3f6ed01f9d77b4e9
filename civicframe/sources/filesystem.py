"""Basic file operations for any file system that Spark can access."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A folder addressed by a Hadoop path or URI. It need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI that tasks use to access the folder through Arrow's file systems."""
        return re.sub(
            "^s3a:", "s3:", self._fs.makeQualified(self._root).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._root)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's immediate children."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def n_bytes(self) -> int:
        """Return the total size in bytes of everything under this path."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically, so that readers never see a partial write."""
        temp_name = f"_{name}.draft"
        stream = self._fs.create(self._child(temp_name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename one entry of this folder. The target must not exist."""
        destination = self._child(target)
        if self._fs.exists(destination):
            raise FileExistsError(f"{self.path}/{target} already exists.")
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._child(source), destination):
            raise OSError(f"Could not move {source} to {target} in {self.path}.")

    def remove(self) -> None:
        """Delete the folder recursively. Use only for temporary folders that the caller has just created."""
        self._fs.delete(self._root, True)
