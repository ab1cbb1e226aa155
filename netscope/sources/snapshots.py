"""Parquet tables that change in whole steps while others read them.

``data/`` holds folders of rows that never change.  ``log/`` holds one small
file per version that lists the folders in use.  A change first writes its rows
to a new folder and then adds a version; until that moment, and for ever if the
change fails, readers see the table as it was.  Nothing is overwritten or
deleted, so whoever still reads an older version can finish.  Folders that the
latest version does not use can be removed by whoever looks after the storage;
:meth:`SnapshotTable.unused_folders` names them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = "batch"  # the column that tells later rows from earlier ones
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of null values


class SnapshotTable:
    """A table under ``path``, in folders by the values of ``partition`` if one is named.

    ``schema`` is only needed to read a table that nothing was written to.  With
    ``sort_by``, each write is sorted by these columns across its files, so that
    a search for a value of the first one reads only the files that can hold it.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str | None = None, schema: str | None = None,
                 sort_by: tuple[str, ...] = ()):
        self.spark, self.path, self.partition, self.schema = spark, path.rstrip("/"), partition, schema
        self.sort_by = (partition, *sort_by) if partition and sort_by else sort_by
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def _names(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def latest(self) -> tuple[int, dict]:
        """The number of the latest version, and its entry: ``folders`` by partition and ``applied`` batches by stream."""
        number = max((int(n.removesuffix(".json")) for n in self._names(f"{self.path}/log") if n[:1].isdigit()), default=0)
        if not number:
            return 0, {"folders": {}, "applied": {}}
        return number, json.loads(self.spark.read.text(f"{self.path}/log/{number:012}.json", wholetext=True).first()[0])

    def _add_version(self, number: int, entry: dict) -> bool:
        """Add a version in one step; false if another writer was faster."""
        name = f"{self.path}/log/.{uuid.uuid4().hex}"
        fs, written = self._fs(name)
        out = fs.create(written)
        out.write(json.dumps(entry).encode())
        out.close()
        rename = getattr(self._hadoop.fs, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.NONE
        try:
            self._hadoop.fs.FileContext.getFileContext(fs.getUri(), self._conf).rename(
                written, self._hadoop.fs.Path(f"{self.path}/log/{number:012}.json"), options)
        except Py4JJavaError as e:
            fs.delete(written, False)
            if "FileAlreadyExistsException" not in e.java_exception.getClass().getName():
                raise
            return False
        return True

    def commit(self, change: Callable[[dict], dict | None]) -> bool:
        """Apply ``change`` to the latest entry, again if another writer got between; false if it returns nothing."""
        while True:
            number, entry = self.latest()
            new = change(entry)
            if new is None:
                return False
            if self._add_version(number + 1, new):
                return True

    def _write(self, rows: DataFrame, order: int) -> dict[str, list[str]]:
        folder = f"{ORDER}=v{order:012}-{uuid.uuid4().hex[:8]}"
        if self.sort_by:
            rows = rows.repartitionByRange(*self.sort_by).sortWithinPartitions(*self.sort_by)
        writer = rows.write.mode("error")
        (writer.partitionBy(self.partition) if self.partition else writer).parquet(f"{self.path}/data/{folder}")
        if not self.partition:
            return {"": [folder]}
        return {n: [folder] for n in self._names(f"{self.path}/data/{folder}") if n.startswith(f"{self.partition}=")}

    def append(self, rows: DataFrame, stream: str | None = None, batch_id: int = 0) -> bool:
        """Add rows.  A batch of a ``stream`` that was added before is passed over."""
        number, entry = self.latest()
        done = lambda e: stream is not None and e["applied"].get(stream, -1) >= batch_id
        if done(entry):
            return False
        written = self._write(rows, number + 1)

        def change(entry: dict) -> dict | None:
            if done(entry):
                return None
            for part, folders in written.items():
                entry["folders"][part] = entry["folders"].get(part, []) + folders
            if stream is not None:
                entry["applied"][stream] = batch_id
            return entry

        return self.commit(change)

    def merge(self, rows: DataFrame, key: str | list[str]) -> int:
        """Add the rows whose ``key`` the table lacks and return how many; rows with the same key must be identical.

        Only the partitions that occur in ``rows`` are looked at.
        """
        new = rows.distinct().persist()
        try:
            value = F.coalesce(F.col(self.partition).cast("string"), F.lit(NO_VALUE))
            parts = [f"{self.partition}={r[0]}" for r in new.select(value).distinct().collect()]
            known = {p: f for p, f in self.latest()[1]["folders"].items() if p in parts}
            missing = new.join(self._rows(known).select(key), key, "left_anti") if known else new
            missing = missing.persist()
            try:
                n = missing.count()
                if n:
                    self.append(missing)
                return n
            finally:
                missing.unpersist()
        finally:
            new.unpersist()

    def rewrite(self, change: Callable[[DataFrame], DataFrame], parts: list[str] | None = None) -> None:
        """Put ``change(rows)`` in the place of the rows of ``parts`` (by default all); rows added meanwhile stay."""
        number, entry = self.latest()
        old = {p: f for p, f in entry["folders"].items() if parts is None or p in parts}
        if not old:
            return
        written = self._write(change(self._rows(old)), number)
        if unexpected := written.keys() - old.keys():
            raise ValueError(f"rows left their partition: {sorted(unexpected)}")

        def swap(entry: dict) -> dict:
            for part, folders in old.items():
                if not set(folders) <= set(entry["folders"].get(part, [])):
                    raise RuntimeError(f"another job has rewritten {part or self.path} meanwhile")
                entry["folders"][part] = written.get(part, []) + [f for f in entry["folders"][part] if f not in folders]
            return entry

        self.commit(swap)

    def _paths(self, folders: dict[str, list[str]]) -> dict[str, list[str]]:
        return {part: [f"{self.path}/data/{f}/{part}".rstrip("/") for f in names] for part, names in folders.items()}

    def _rows(self, folders: dict[str, list[str]]) -> DataFrame:
        paths = [p for of_part in self._paths(folders).values() for p in of_part]
        if not paths and self.schema:
            return self.spark.createDataFrame([], f"{self.schema}, {ORDER} string")
        reader = self.spark.read.option("basePath", f"{self.path}/data")
        return (reader.schema(f"{self.schema}, {ORDER} string") if self.schema else reader).parquet(*paths)

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The rows of the latest version, with the column ``batch``: larger for rows that were added later."""
        folders = self.latest()[1]["folders"]
        return self._rows({p: f for p, f in folders.items() if parts is None or p in parts})

    def sizes(self) -> dict[str, tuple[int, int]]:
        """How many files and bytes each partition has."""
        found = {}
        for part, paths in self._paths(self.latest()[1]["folders"]).items():
            files = [s for p in paths for fs, f in [self._fs(p)] for s in fs.listStatus(f) if s.getPath().getName().startswith("part-")]
            found[part] = len(files), sum(s.getLen() for s in files)
        return found

    def unused_folders(self) -> list[str]:
        """Data folders that the latest version does not use: replaced ones, and those of failed or running writes."""
        used = {f for names in self.latest()[1]["folders"].values() for f in names}
        return [f"{self.path}/data/{f}" for f in self._names(f"{self.path}/data") if f not in used]


def compact(table: SnapshotTable, key: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Store each partition in as few files of ``file_bytes`` as it needs, with one row per ``key``.

    Rows with the same key must be identical.  Returns per partition the rows
    and files before and after.  Partitions that are in order are left alone.
    """
    by = table.partition
    count = lambda: {r[0]: (r[1], r[2]) for r in table.read().groupBy(by, key).agg(F.count(F.lit(1)).alias("n")).groupBy(
        F.coalesce(F.col(by).cast("string"), F.lit(NO_VALUE))).agg(F.sum("n"), F.count(F.lit(1))).collect()}
    before, files = count(), table.sizes()
    wanted = {p: min(n, max(1, -(-size // file_bytes))) for p, (n, size) in files.items()}
    value = lambda part: part.removeprefix(f"{by}=")
    untidy = [p for p, (n, _) in files.items() if n > wanted[p] or before[value(p)][0] > before[value(p)][1]]

    def rewritten(rows: DataFrame) -> DataFrame:
        first = [0, *accumulate(wanted[p] for p in untidy)]
        numbers = table.spark.createDataFrame([(value(p), n, wanted[p]) for p, n in zip(untidy, first)], "_part string, _first int, _files int")
        part = F.coalesce(F.col(by).cast("string"), F.lit(NO_VALUE))
        once = rows.drop(ORDER).distinct().withColumn("_part", part).join(F.broadcast(numbers), "_part")  # one row per partition
        file = F.col("_first") + F.pmod(F.xxhash64(key), F.col("_files"))  # each file is written by a task of its own
        return once.repartitionById(first[-1], file.cast("int")).drop("_part", "_first", "_files").sortWithinPartitions(by, key)

    if untidy:
        table.rewrite(rewritten, untidy)
    after, files_after = count(), table.sizes()
    rows = [(value(p), before[value(p)][0], after[value(p)][0], n, files_after[p][0]) for p, (n, _) in files.items()]
    report = table.spark.createDataFrame(rows, f"{by} string, rows_before long, rows_after long, files_before long, files_after long")
    return report.withColumn(by, F.nullif(by, F.lit(NO_VALUE)).cast(table.read().schema[by].dataType))
