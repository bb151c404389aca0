"""Small-file I/O and renames on any file system accessible to Spark."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration. File names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = self._java_class("org.apache.hadoop.fs.Path")
        self._files = self._new_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(self._new_path(path))

    def _java_class(self, name: str):
        return getattr(self._jvm, name)

    def _path(self, name: str):
        return self._new_path(self._root, name)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Hadoop's default file system setting."""
        return self._root.toUri().toString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self, hidden: tuple[str, ...] = ("_", ".")) -> list[str]:
        """Return sorted entry names without a `hidden` prefix, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        # Fetch the listing as one "{path,path}" string. A Py4J call per path would slow a stream as commits accumulate.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._root)
        )
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = listing[1:-1].replace(f"{self._root.toString()}/", "").split(",")
        return sorted(name for name in names if name and not name.startswith(hidden))

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._path(name))
        try:
            return json.loads(
                self._java_class("org.apache.commons.io.IOUtils").toString(
                    stream, "UTF-8"
                )
            )
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Atomically create a JSON file. If two writers race, one raises `FileExistsError`."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._link(temp_name, name):
            self._files.delete(self._path(temp_name), False)
        else:
            self.rename(temp_name, name)

    def _link(self, src: str, dst: str) -> bool:
        """Try to create a hard link on the local file system and return whether it succeeded.

        A local rename would overwrite a file created after the existence check, whereas a hard link fails.
        """
        if self._root.toUri().getScheme() != "file":
            return False
        local_dir = self._root.toUri().getPath()
        try:
            os.link(f"{local_dir}/{src}", f"{local_dir}/{dst}")
        except OSError:
            return False
        return True

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if the destination exists."""
        dst_path = self._path(dst)
        if self._files.exists(dst_path) or not self._files.rename(
            self._path(src), dst_path
        ):
            raise FileExistsError(
                f"another writer has already published {dst_path.toString()}"
            )
