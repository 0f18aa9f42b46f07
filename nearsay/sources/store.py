"""Parquet tables that support concurrent writers and idempotent retries.

Each write goes to a hidden staging directory, which is renamed once complete. The write is committed by
a small versioned manifest listing the active directories and each stream's last batch. Only one writer
can commit a given version; the others read its manifest and retry with the next. Readers need only the
latest manifest, so read cost doesn't grow with the table's history. Nothing is overwritten or deleted.

Concurrent writers need a file system with atomic directory renames, such as HDFS. Jobs access storage
only through :class:`Table`, so adopting a transactional table format means replacing only this module.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearsay.sources import files

# Write sequence column passed to a layout's ``fold``. Rows from later writes have higher values.
WRITE_NO = "write_no"
MOST_WRITES_TO_FOLD = 16

_RECORDS_PER_FOLDER = 250

Transform = Callable[[DataFrame], DataFrame]


class ConcurrentRewriteError(RuntimeError):
    """Raised when another job has already rewritten the same rows. That job's result is left intact."""


@dataclass(frozen=True)
class Layout:
    """A table definition: schema, merge logic, sort order and row visibility.

    ``fold`` gives appends upsert semantics: it merges the rows of several writes into the current
    state, e.g. by keeping the latest row per key or summing counts. The cost of an upsert therefore
    depends only on its own rows, not on the table size. Rows that fail the SQL predicate ``visible``,
    such as tombstones, take part in the merge but are hidden from readers. ``sort_by`` sorts the files
    so that a filter on its first column can skip most of their data.
    """

    schema: str
    fold: Transform | None = None
    sort_by: tuple[str, ...] = ()
    visible: str = "true"

    def at(self, spark: SparkSession, path: str) -> Table:
        return Table(spark, str(path).rstrip("/"), self)


class _Part(NamedTuple):
    """One write's directory and size, or the table's initial files. Names are relative to the table."""

    names: list[str]
    size: int | None = None


class _Manifest(NamedTuple):
    version: int
    parts: list[_Part]
    last_batches: dict[str, int]
    retired: list[str]


@dataclass(frozen=True)
class Table:
    """A table stored at a path. Any plain Parquet files already there are its initial data."""

    spark: SparkSession
    path: str
    layout: Layout

    def read(self, prefilter: Transform | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes. Empty if nothing is stored.

        ``prefilter`` selects the relevant keys before the merge, so that no others are shuffled.
        """
        return self._read(self._record().parts, prefilter).filter(self.layout.visible)

    def follow(self) -> DataFrame:
        """Stream the rows of each completed append exactly once."""
        return self.spark.readStream.schema(self.layout.schema).parquet(
            f"{self.path}/write=append.*"
        )

    def append(self, df: DataFrame, label: str | None = None) -> Table:
        """Append rows, or upsert them if the layout has a ``fold``, in which case keys must be unique.

        A write whose ``label`` is already committed is skipped, which makes retries idempotent.
        Committing ``NAME.N`` also marks lower-numbered labels with the same name as committed.
        """
        if label and not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        if not _is_batch_committed(manifest := self._record(), label):
            manifest = self._commit(
                self._write(df, f"append.{label or uuid.uuid4().hex}"), [], label
            )
        if len(manifest.parts) > MOST_WRITES_TO_FOLD:
            self._merge_newest(manifest.parts)
        return self

    def rewrite(self, transform: Transform, tasks: int | None = None) -> Table:
        """Replace the current rows with the result of ``transform``, preserving concurrent appends.

        For sorted layouts, ``tasks`` is the number of range partitions (default: the session's setting).
        """
        parts = self._record().parts
        df = transform(self._read(parts))
        self._commit(
            self._write(df, f"whole.{uuid.uuid4().hex}", in_ranges=True, tasks=tasks),
            parts,
        )
        return self

    def replace(self, df: DataFrame, tasks: int | None = None) -> Table:
        """Replace the table's contents with ``df``. If it derives from this table, use :meth:`rewrite`."""
        return self.rewrite(lambda _: df, tasks)

    def start_with(self, df: DataFrame) -> Table:
        """Initialize the table with ``df``, unless it already has data."""
        return self if self._record().parts else self.replace(df)

    def compact(self) -> Table:
        """Compact the current rows into one directory, so that reads need no merge."""
        return self.rewrite(lambda df: df)

    def require(self) -> Table:
        """Raise if the table doesn't exist, so that a mistyped input path isn't read as an empty table."""
        if not self._record().parts:
            raise FileNotFoundError(f"no table at {self.path}")
        return self

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._record().version

    def size(self) -> int:
        """Return the total size of the active data files in bytes."""
        return sum(map(self._size_of, self._record().parts))

    def superseded(self) -> list[str]:
        """Return the paths made obsolete by later writes, safe to delete once no stream reads them."""
        if not self.version():
            return []
        manifests = self.spark.read.schema("retired array<string>").json(
            f"{self.path}/_log/*/*/record.json"
        )
        retired = {name for (name,) in manifests.select(F.explode("retired")).collect()}
        return [
            path
            for path in files.listing(self.spark, self.path)
            if path.rpartition("/")[2] in retired
        ]

    def _merge_newest(self, parts: list[_Part]) -> None:
        """Compact the latest writes into one, skipping much larger ones to limit write amplification."""
        start = len(parts) - 2
        sizes = list(map(self._size_of, parts))
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        merged = self._write(
            self._read(parts[start:]), f"merge.{uuid.uuid4().hex}", in_ranges=start == 0
        )
        with suppress(ConcurrentRewriteError):
            self._commit(merged, parts[start:])

    def _read(
        self, parts: list[_Part], prefilter: Transform | None = None
    ) -> DataFrame:
        paths = [path for part in parts for path in self._paths_of(part)]
        df = self.spark.read.schema(self.layout.schema).parquet(*paths)
        columns = df.columns
        needs_merge = self.layout.fold and len(parts) > 1
        if needs_merge:
            later_parts = ", ".join(f"'{part.names[0]}'" for part in parts[1:])
            write_no_sql = f"array_position(array({later_parts}), split_part(_metadata.file_path, '/', -2))"
            df = df.withColumn(WRITE_NO, F.expr(write_no_sql))
        if prefilter:
            df = prefilter(df)
        return (self.layout.fold(df) if needs_merge else df).select(columns)

    def _write(
        self,
        df: DataFrame,
        name: str,
        in_ranges: bool = False,
        tasks: int | None = None,
    ) -> _Part:
        """Write a part directory, unless an earlier attempt already completed it."""
        part_dir = f"{self.path}/write={name}"
        if not files.exists(self.spark, f"{part_dir}/_SUCCESS"):
            df = df.to(StructType.fromDDL(self.layout.schema))
            if sort_cols := self.layout.sort_by:
                # Range partitioning needs a sampling pass, worthwhile for a full table but not an append.
                range_args = (tasks, *sort_cols) if tasks else sort_cols
                df = (
                    df.repartitionByRange(*range_args)
                    if in_ranges
                    else df.hint("rebalance", sort_cols[0])
                )
                df = df.sortWithinPartitions(*sort_cols)
            df.write.parquet(staging_dir := self._new_draft())
            files.rename(self.spark, staging_dir, part_dir)
        return _Part([f"write={name}"], files.size(self.spark, part_dir))

    def _commit(
        self, added: _Part, replaced: list[_Part], label: str | None = None
    ) -> _Manifest:
        """Commit a part as a replacement or an append, retrying against the latest manifest if needed."""
        while not _is_batch_committed(manifest := self._record(), label):
            # Rewriting an empty table replaces no parts, but still conflicts with a concurrent rewrite.
            has_conflict = (
                _is_full_snapshot(added)
                and not replaced
                and any(map(_is_full_snapshot, manifest.parts))
            )
            if has_conflict or any(part not in manifest.parts for part in replaced):
                raise ConcurrentRewriteError(
                    f"{self.path} was rewritten by another job"
                )
            default_start = 0 if _is_full_snapshot(added) else len(manifest.parts)
            start = manifest.parts.index(replaced[0]) if replaced else default_start
            next_manifest = _Manifest(
                manifest.version + 1,
                [
                    *manifest.parts[:start],
                    added,
                    *manifest.parts[start + len(replaced) :],
                ],
                manifest.last_batches
                | dict([_parse_batch_label(label)] if label else []),
                [name for part in replaced for name in part.names],
            )
            manifest_json = json.dumps(next_manifest._asdict())
            staging_dir = self._new_draft()
            version_dir = f"{self.path}/_log/{next_manifest.version // _RECORDS_PER_FOLDER:09}/{next_manifest.version:012}"
            files.write_text(self.spark, f"{staging_dir}/record.json", manifest_json)
            # A rename never overwrites a non-empty directory, so the first writer wins.
            files.rename(self.spark, staging_dir, version_dir)
            if (
                files.read_text(self.spark, f"{version_dir}/record.json")
                == manifest_json
            ):
                return next_manifest
        return manifest

    def _record(self) -> _Manifest:
        for log_dir in sorted(
            files.listing(self.spark, f"{self.path}/_log"), reverse=True
        ):
            if version_dirs := files.listing(self.spark, log_dir):
                manifest = _Manifest(
                    **json.loads(
                        files.read_text(self.spark, f"{max(version_dirs)}/record.json")
                    )
                )
                return manifest._replace(
                    parts=[_Part(*part) for part in manifest.parts]
                )
        return _Manifest(0, self._starting_parts(), {}, [])

    def _starting_parts(self) -> list[_Part]:
        names = (
            path.rpartition("/")[2] for path in files.listing(self.spark, self.path)
        )
        initial_files = sorted(name for name in names if not name.startswith("write="))
        if len(initial_files) == 1 and files.is_file(self.spark, self.path):
            initial_files = [""]
        return [_Part(initial_files)] if initial_files else []

    def _paths_of(self, part: _Part) -> list[str]:
        return [f"{self.path}/{name}".rstrip("/") for name in part.names]

    def _size_of(self, part: _Part) -> int:
        return part.size or sum(
            files.size(self.spark, path) for path in self._paths_of(part)
        )

    def _new_draft(self) -> str:
        return f"{self.path}/_drafts/_{uuid.uuid4().hex}"


def _is_full_snapshot(part: _Part) -> bool:
    return part.names[0].startswith("write=whole.")


def _parse_batch_label(label: str) -> tuple[str, int]:
    writer_id, _, batch_id = label.rpartition(".")
    return (
        (writer_id, int(batch_id)) if writer_id and batch_id.isdecimal() else (label, 0)
    )


def _is_batch_committed(manifest: _Manifest, label: str | None) -> bool:
    if not label:
        return False
    writer_id, batch_id = _parse_batch_label(label)
    return manifest.last_batches.get(writer_id, -1) >= batch_id
