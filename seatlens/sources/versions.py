"""Sets of tables that are loaded and replaced together.

Every load writes its tables to a new folder.  One small file, put in place by a
single rename, then makes them a version, so readers see all tables of one load or
none.  The newest version and the one before it can be read by number.  Older ones,
and what stopped loads left, are removed by a later load unless someone reads them.
Only folders made through the same object are removed; those of earlier runs are left
to the owner of the place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from seatlens.session import run_concurrently
from seatlens.sources.fs import HadoopFs

KEPT = 2


class VersionedTables:
    """Versions of a set of tables under the folder `home`; one load runs at a time."""

    def __init__(self, spark: SparkSession, home: str) -> None:
        self.spark, self.home, self.fs = spark, home.rstrip("/"), HadoopFs(spark, home)
        self._made: set[str] = set()

    def _records(self) -> dict[int, str]:
        """The file of each version by its number."""
        folder = f"{self.home}/versions"
        files = self.fs.list_files(folder) if self.fs.exists(folder) else []
        numbers = {f.rsplit("/", 1)[-1].removesuffix(".json"): f for f in files if f.endswith(".json")}
        return {int(n): f for n, f in numbers.items() if n.isdigit()}

    def versions(self) -> list[int]:
        """Numbers of the versions that can be read, the current one last."""
        return sorted(self._records())

    def load(self, tables: Mapping[str, DataFrame]) -> int:
        """Write the tables and make them the current version; returns its number.
        A load that fails or is killed changes nothing for readers."""
        folder = f"{self.home}/loads/{uuid.uuid4().hex}"
        self._made.add(folder)
        run_concurrently([lambda n=n, d=d: d.write.parquet(f"{folder}/{n}") for n, d in tables.items()])
        number = max(self.versions(), default=0) + 1
        draft = f"{folder}/version.json"
        self.fs.write_text(draft, json.dumps({"folder": folder, "tables": list(tables)}))
        self.fs.rename_new(draft, f"{self.home}/versions/{number}.json")
        self._clean()
        return number

    @contextmanager
    def read(self, number: int | None = None) -> Iterator[dict[str, DataFrame]]:
        """The tables of a version, by default the current one.  Its files stay until
        the block ends, whatever is loaded meanwhile."""
        records = self._records()
        number = max(records, default=0) if number is None else number
        if number not in records:
            raise LookupError(f"version {number} is not in {self.home}; there are {sorted(records)}")
        lease = f"{self.home}/readers/{number}-{uuid.uuid4().hex}"
        self.fs.write_text(lease, "")
        try:
            version = json.loads(self.fs.read_text(records[number]))
            yield {t: self.spark.read.parquet(f"{version['folder']}/{t}") for t in version["tables"]}
        finally:
            self.fs.delete_tree(lease)

    def _clean(self) -> None:
        """Remove versions beyond the newest KEPT, and folders of stopped loads."""
        records = self._records()
        leases = self.fs.list_files(f"{self.home}/readers") if self.fs.exists(f"{self.home}/readers") else []
        read = {int(f.rsplit("/", 1)[-1].split("-")[0]) for f in leases}
        used = {n: json.loads(self.fs.read_text(f))["folder"] for n, f in records.items()}
        for number in sorted(records)[:-KEPT]:
            if number not in read and used[number] in self._made:
                self.fs.delete_tree(records[number])
                del used[number]
        for folder in self._made - set(used.values()):
            self.fs.delete_tree(folder)
            self._made.discard(folder)
