"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def files_below(self, suffix: str) -> list[str]:
        """Recursively list the paths of files ending with ``suffix``, in sorted order."""
        paths = []
        for name in self.children():
            if name.endswith(suffix):
                paths.append(f"{self._location}/{name}")
            elif not name.startswith(("_", ".")):
                paths += SharedPath(
                    self._spark, f"{self._location}/{name}"
                ).files_below(suffix)
        return paths

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically, so readers never see a partial write. Fails if it exists."""
        temp_path = SharedPath(self._spark, f"{self._location}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self._location)

    def move_to(self, location: str) -> None:
        """Rename this path to ``location``, which must not already exist."""
        target = SharedPath(self._spark, location)
        if target.exists():
            raise FileExistsError(location)
        if not self._system.rename(self._path, target._path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"cannot move {self._location} to {location}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
