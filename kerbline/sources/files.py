"""Lightweight metadata operations on any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

GLOB_CHARACTERS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return "".join(f"\\{char}" if char in GLOB_CHARACTERS else char for char in path)


class HadoopFiles:
    """Wrapper around a session's Hadoop file systems, addressed by path or URI."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme and without percent-encoding."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def file_names(self, directory: str) -> list[str]:
        """Return the sorted names of the files directly under ``directory``."""
        fs, hadoop_path = self._resolve(directory)
        entries = fs.listStatus(hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries if entry.isFile())

    def folder_names(self, directory: str) -> list[str]:
        """Return the sorted names of the subdirectories directly under ``directory``."""
        fs, hadoop_path = self._resolve(directory)
        entries = fs.listStatus(hadoop_path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._path_type(hadoop_path.getParent(), f".draft-{uuid4().hex}")
        with closing(fs.create(temp_path)) as stream:
            stream.write(text.encode())
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory, failing if ``new_path`` already exists."""
        fs, source = self._resolve(path)
        target = self._path_type(new_path)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"Cannot rename {path} to {new_path}")

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named directory that the caller owns and may delete."""
        fs, hadoop_path = self._resolve(f"{parent}/{prefix}-{uuid4().hex}")
        fs.mkdirs(hadoop_path)
        return OwnFolder(fs, fs.makeQualified(hadoop_path))


class OwnFolder:
    """A uniquely named directory created by this run. A run only deletes directories it owns."""

    def __init__(self, fs, hadoop_path) -> None:
        self._system, self._resolved = fs, hadoop_path
        self.path: str = hadoop_path.toString()
        self.name: str = hadoop_path.getName()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._resolved, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._resolved)
