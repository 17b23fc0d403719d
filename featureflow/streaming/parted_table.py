"""A stored table that micro-batches change, a few parts at a time.

Every row belongs to a part, named by an expression over its columns, such as the hour of an
event. A batch writes one piece, holding a folder for each part it touches, and then a manifest
that names the pieces of every part. The manifest is the commit: readers follow the newest one,
and a batch that runs again after a stop starts from the manifest before it. So each batch takes
effect once, wherever it stopped.

Pieces that no longer count are removed once the next batch has committed, so a reader that just
started still finds its files. Only what this process made is ever removed; what an earlier one
left behind is listed by ``superseded`` for whoever looks after the storage.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Pieces of like size that a part collects before they become one.
FANOUT = 8
PART = "_part"

#: For each part, its pieces as [batch, level]; a piece of level n + 1 took in FANOUT of level n.
Manifest = dict[str, list[list[int]]]

#: Files and folders that this process made.
_made: set[str] = set()


class PartedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: Column) -> None:
        """``part`` gives a short text of letters, digits and hyphens, never NULL."""
        self.path, self.schema = path.rstrip("/"), schema
        self._spark, self._part = spark, part

    # ---------------------------------------------------------------- files

    def _folder(self, path: str):
        found = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()), found

    def _names(self, path: str) -> list[str]:
        files, folder = self._folder(path)
        return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []

    def _remove(self, path: str) -> None:
        if path in _made:
            files, folder = self._folder(path)
            files.delete(folder, True)
            _made.discard(path)

    def _batches(self) -> list[int]:
        return sorted(int(name) for name in self._names(f"{self.path}/_manifests") if name.isdigit())

    def _load(self, batch_id: int) -> Manifest:
        text = self._spark.read.text(f"{self.path}/_manifests/{batch_id}", wholetext=True).first()
        return json.loads(text[0])

    # ---------------------------------------------------------------- reading

    def manifest(self, before: int | None = None) -> Manifest:
        """The pieces of each part, as of the last commit (before batch ``before``)."""
        batches = [b for b in self._batches() if before is None or b < before]
        return self._load(batches[-1]) if batches else {}

    def _read(self, pieces: list[tuple[str, int]]) -> DataFrame:
        # No part is read through its folder name, so the columns are exactly the schema's.
        paths = [f"{self.path}/piece={batch}/{PART}={part}" for part, batch in pieces]
        if not paths:
            return self._spark.createDataFrame([], self.schema)
        return self._spark.read.schema(self.schema).parquet(*paths)

    def read(self, parts: Collection[str] | None = None, before: int | None = None) -> DataFrame:
        """The rows of all parts, or of those named; no file of another part is opened."""
        found = self.manifest(before)
        chosen = found if parts is None else [p for p in parts if p in found]
        return self._read([(p, batch) for p in chosen for batch, _ in found[p]])

    def touched(self, rows: DataFrame) -> list[str]:
        """The parts that ``rows`` belong to: names only, so never more than the table has."""
        return [row[0] for row in rows.select(self._part).distinct().collect()]

    # ---------------------------------------------------------------- writing

    def _commit(self, rows: DataFrame | None, batch_id: int, manifest: Manifest) -> None:
        if rows is not None:
            piece = f"{self.path}/piece={batch_id}"
            # Rebalancing writes few large files for a part and spreads a large part over tasks.
            spread = rows.select(*self.schema.fieldNames(), self._part.alias(PART)).hint("rebalance", PART)
            spread.write.mode("overwrite").partitionBy(PART).parquet(piece)
            _made.add(piece)
            _made.update(f"{piece}/{PART}={part}" for part in manifest)
        files, target = self._folder(f"{self.path}/_manifests/{batch_id}")
        out = files.create(target, True)
        out.write(json.dumps(manifest).encode())
        out.close()
        _made.add(f"{self.path}/_manifests/{batch_id}")
        self._tidy()

    def append(self, rows: DataFrame, batch_id: int, drop: Collection[str] = ()) -> None:
        """Adds ``rows``, repeats kept, and drops the parts named in ``drop``.

        A part's small pieces are written together with its new rows when FANOUT of like size
        have come, so a row is rewritten a few times at most, however many batches there are.
        """
        old = self.manifest(before=batch_id)
        manifest = {part: pieces for part, pieces in old.items() if part not in drop}
        joined: list[tuple[str, int]] = []
        touched = self.touched(rows)
        for part in touched:
            pieces, level = manifest.get(part, []), 0
            while sum(at == level for _, at in pieces) >= FANOUT - 1:
                joined += [(part, batch) for batch, at in pieces if at == level]
                pieces = [[batch, at] for batch, at in pieces if at != level]
                level += 1
            manifest[part] = [*pieces, [batch_id, level]]
        if joined:
            rows = rows.select(self.schema.fieldNames()).unionByName(self._read(joined))
        self._commit(rows if touched else None, batch_id, manifest)

    def upsert(self, rows: DataFrame, batch_id: int, keys: Sequence[str]) -> None:
        """Puts ``rows`` in place of those with equal ``keys``; only the parts touched are written.

        ``rows`` hold a key once. The part must follow from the keys. NULL keys are equal.
        """
        touched = self.touched(rows)
        new = rows.select(self.schema.fieldNames())
        same = [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys]
        kept = self.read(touched, before=batch_id).alias("old").join(new.alias("new"), same, "left_anti")
        manifest = self.manifest(before=batch_id) | {part: [[batch_id, 0]] for part in touched}
        self._commit(kept.unionByName(new) if touched else None, batch_id, manifest)

    # ---------------------------------------------------------------- upkeep

    def superseded(self) -> list[str]:
        """Folders that neither the last commit nor the one before it needs."""
        batches = self._batches()
        needed = {(p, b) for batch in batches[-2:] for p, found in self._load(batch).items() for b, _ in found}
        spare = [f"{self.path}/_manifests/{batch}" for batch in batches[:-2]]
        for piece in self._names(self.path):
            if piece.startswith("piece=") and (batch := int(piece[6:])) <= max(batches, default=-1):
                parts = [n.partition("=")[2] for n in self._names(f"{self.path}/{piece}") if n.startswith(PART)]
                unused = [part for part in parts if (part, batch) not in needed]
                if len(unused) == len(parts):
                    spare.append(f"{self.path}/{piece}")
                else:
                    spare += [f"{self.path}/{piece}/{PART}={part}" for part in unused]
        return spare

    def _tidy(self) -> None:
        for path in self.superseded():
            self._remove(path)
