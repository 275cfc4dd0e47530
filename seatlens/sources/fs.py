"""File-system calls through Hadoop's FileSystem API, so the same code works
on local disks, HDFS and cloud object stores."""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import SparkSession


class HadoopFs:
    """Hadoop file-system calls for a path (local, HDFS or cloud stores)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(path).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def is_file(self, p: str) -> bool:
        path = self._path(p)
        return bool(self._fs.exists(path)) and bool(self._fs.getFileStatus(path).isFile())

    def list_files(self, folder: str) -> list[str]:
        return [s.getPath().toString() for s in self._fs.listStatus(self._path(folder)) if s.isFile()]

    def list_dirs(self, folder: str) -> list[str]:
        return [s.getPath().toString() for s in self._fs.listStatus(self._path(folder)) if s.isDirectory()]

    def longest_file(self, path: str) -> int:
        """Bytes of the largest file at or under path, hidden ones left out."""
        found = self._fs.globStatus(self._path(path)) or []
        longest = 0
        for status in found:
            if status.isFile():
                longest = max(longest, status.getLen())
            else:
                inside = [s for s in self._fs.listStatus(status.getPath()) if s.getPath().getName()[0] not in "._"]
                longest = max([longest, *(s.getLen() if s.isFile() else self.longest_file(s.getPath().toString()) for s in inside)])
        return longest

    def join_files(self, parts: list[str], dest: str) -> None:
        """Write the bytes of the parts one after the other to the new file dest,
        through a small buffer."""
        out = self._fs.create(self._path(dest), False)
        try:
            for part in parts:
                source = self._fs.open(self._path(part))
                try:
                    self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 4 << 20, False)
                finally:
                    source.close()
        finally:
            out.close()

    def write_text(self, p: str, text: str) -> None:
        """Write a short text to the file p, replacing it."""
        out = self._fs.create(self._path(p), True)
        try:
            out.write(bytearray(text, "utf-8"))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        source = self._fs.open(self._path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def rename_new(self, src: str, dst: str) -> None:
        """Rename the file src to dst in one step; a file at dst is an error."""
        self._fs.mkdirs(self._path(dst).getParent())
        if self._fs.exists(self._path(dst)) or not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def delete_tree(self, p: str) -> None:
        self._fs.delete(self._path(p), True)

    def rename_dir(self, src: str, dst: str) -> None:
        """Rename the folder src to the new name dst in one step."""
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def rename_over(self, src: str, dst: str) -> None:
        """Rename the file src to dst in one step, replacing a file at dst.

        File systems whose plain rename refuses an existing target (HDFS) get
        the overwriting rename of the FileContext API."""
        s, d = self._path(src), self._path(dst)
        if self._fs.rename(s, d):
            return
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = SparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), self._conf).rename(s, d, options)
