"""Job outputs stored as plain Parquet directories, with crash-safe and idempotent writes.

Parquet readers see only a table's current rows. Each write goes to a hidden staging directory, is
committed by publishing a small JSON manifest, and is then moved into place. If a job fails before
the commit, the table is unchanged; if it fails after, the move is completed the next time the table
is opened. Nothing is deleted: replaced files are archived under ``_superseded``.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.types import StructType

from meterflow.functions.clock import reading_date
from meterflow.session import run_concurrently
from meterflow.sources import files
from meterflow.sources.scratch import new_scratch_path

DATE = "reading_date"

Label = str | int | list[int] | None


class VersionedFolder:
    """A directory with a commit log of one numbered manifest (``note``) per write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._number = self._count_notes()
        self.note = self._read_note(self._number) if self._number else {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.note)

    @property
    def label(self) -> Label:
        """The latest commit's label, which identifies a batch, delivery or input fingerprint."""
        return self.note.get("label")

    def is_at(self, label: Label) -> bool:
        """Return whether the latest commit has this label. ``None`` never matches."""
        return label is not None and label == self.label

    def history(self) -> list[Label]:
        """Return the labels of all commits, oldest first."""
        return [self._read_note(index + 1)["label"] for index in range(self._number)]

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if no write has been committed."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been written to {self.path}")

    def new_version(self) -> str:
        """Generate a unique directory name for the next write."""
        return f"v{self._number + 1}-{uuid4().hex[:8]}"

    def publish(self, **manifest) -> None:
        """Commit a manifest. Fails if another job has committed since the log was read."""
        files.write_text_atomically(
            self.spark, self._note_path(self._number + 1), json.dumps(manifest)
        )
        self._number += 1
        self.note = manifest

    def _count_notes(self) -> int:
        """Count the manifests by exponential search, to avoid listing a long commit log."""

        def is_missing(commit_number: int) -> bool:
            return not files.exists(self.spark, self._note_path(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _note_path(self, commit_number: int) -> str:
        return f"{self.path}/_notes/{commit_number:010d}.json"

    def _read_note(self, commit_number: int) -> dict:
        return json.loads(files.read_text(self.spark, self._note_path(commit_number)))


class Table(VersionedFolder):
    """An output table, optionally partitioned, usually by ``reading_date`` (the date of ``ts``).

    A write with the same label as the latest commit is skipped, so replaying the last batch after
    a restart is idempotent. As with any Parquet directory, only one job should use a table at a
    time, and a write invalidates DataFrames that were read before it.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if "written" in self.note:
            self._move_into_place()

    @property
    def schema(self) -> StructType:
        """The schema recorded in the latest commit."""
        self.require()
        return StructType.fromJson(self.note["schema"])

    def read(self, partition_values: Collection[date | int] | None = None) -> DataFrame:
        """Read the current rows, pruned to ``partition_values`` (such as dates) if given."""
        schema = self.schema
        partition_col = self.note["partition"]
        paths = [self.path]
        if partition_values is not None:
            if not partition_col:
                raise ValueError(f"{self.path} is not partitioned")
            partition_dirs = {f"{partition_col}={value}" for value in partition_values}
            paths = [
                f"{self.path}/{name}"
                for name in self._contents(self.path)
                if name in partition_dirs
            ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.drop(partition_col) if partition_col else df

    def dates_written_after(self, label: Label) -> list[date]:
        """Return the dates written after the commit with ``label``, or all if none matches."""
        partition_dirs = set()
        for manifest in map(self._read_note, range(self._number, 0, -1)):
            if label is not None and manifest["label"] == label:
                break
            partition_dirs.update(manifest["written"])
        return sorted(
            date.fromisoformat(name.removeprefix(f"{DATE}=")) for name in partition_dirs
        )

    def superseded(self) -> list[str]:
        """List the archive directories, one per write that replaced files. No job reads them."""
        archive_dir = f"{self.path}/_superseded"
        return [f"{archive_dir}/{name}" for name in self._contents(archive_dir)]

    def replace(
        self, df: DataFrame, by_date: bool = False, label: Label = None
    ) -> None:
        """Overwrite the entire table with ``df``."""
        if by_date:
            df = df.select("*", reading_date())
        self._commit(df, DATE if by_date else None, label, whole=True)

    def append(self, df: DataFrame, label: Label = None) -> None:
        """Append ``df`` to an unpartitioned table."""
        self._commit(df, None, label)

    def replace_parts(
        self, df: DataFrame, partition_col: str, label: Label = None
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._commit(df, partition_col, label)

    def replace_dates(self, df: DataFrame, label: Label = None) -> None:
        """Overwrite the date partitions present in ``df``, leaving all others untouched."""
        self.replace_parts(df.select("*", reading_date()), DATE, label)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: Label = None,
    ) -> None:
        """Overwrite the affected date partitions with ``merge_fn(existing rows, updates_df)``."""
        if not self.is_at(label):
            self.replace_dates(
                merge_fn(self.read_beside(updates_df), updates_df), label
            )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows for the dates in ``df``, which must have the table's schema."""
        return self.read(collect_distinct_dates(df)) if self.exists() else df.limit(0)

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], label: Label = None
    ) -> None:
        """Insert ``updates_df``, replacing existing rows with the same keys."""
        self.merge(
            updates_df,
            lambda old, new: new.unionByName(old.join(new, list(keys), "anti")),
            label,
        )

    def _commit(
        self,
        df: DataFrame,
        partition_col: str | None,
        label: Label,
        whole: bool = False,
    ) -> None:
        if self.is_at(label):
            return
        if not self.exists() and self._contents(self.path):
            raise FileExistsError(f"{self.path} holds files that no job has written")
        if self.exists() and not whole and partition_col != self.note["partition"]:
            raise ValueError(f"{self.path} is partitioned in another way")
        version = self.new_version()
        staging_dir = f"{self.path}/_staged/{version}"
        # Rebalance to write one file per small partition and split skewed ones across tasks.
        writer = (df.hint("rebalance", partition_col) if partition_col else df).write
        writer.parquet(staging_dir, partitionBy=partition_col, compression="zstd")
        written = self._contents(staging_dir)
        existing = set(self._contents(self.path)) if whole or partition_col else set()
        self.publish(
            label=label,
            version=version,
            partition=partition_col,
            schema=StructType(
                [f for f in df.schema if f.name != partition_col]
            ).jsonValue(),
            written=written,
            replaced=sorted(existing if whole else existing.intersection(written)),
        )
        self._move_into_place()

    def _move_into_place(self) -> None:
        """Apply or resume the latest commit: archive replaced files, then move in staged files."""
        version = self.note["version"]
        staging_dir, archive_dir = (
            f"{self.path}/{subdir}/{version}" for subdir in ("_staged", "_superseded")
        )
        pending = self._contents(staging_dir)
        if pending == self.note["written"] and self.note["replaced"]:
            to_archive = set(self.note["replaced"]).intersection(
                self._contents(self.path)
            )
            files.move_all(self.spark, to_archive, self.path, archive_dir)
        files.move_all(self.spark, pending, staging_dir, self.path)

    def _contents(self, directory: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, directory)
            if name[0] not in "_."
        ]


class Output:
    """The output directory for a job's tables and models.

    Defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(output_dir) if output_dir else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the table or model ``name``."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        """Open the table ``name`` at its latest version. It need not exist yet."""
        return Table(self.spark, self.path(name))

    def read(self, name: str, dates: Collection[date] | None = None) -> DataFrame:
        """Read the current rows of the table ``name``."""
        return self.table(name).read(dates)

    def save(self, name: str, df: DataFrame, by_date: bool = False) -> DataFrame:
        """Overwrite the table ``name`` and read it back."""
        table = self.table(name)
        table.replace(df, by_date)
        return table.read()

    def save_all(self, tables: Mapping[str, DataFrame], label: Label = None) -> None:
        """Overwrite several tables concurrently."""
        writes = [
            partial(self.table(name).replace, df, label=label)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def stage(
        self,
        name: str,
        label: Label,
        build_fn: Callable[[], DataFrame],
        by_date: bool = False,
    ) -> DataFrame:
        """Like ``save``, but skip the build and write if the latest commit has ``label``."""
        table = self.table(name)
        if not table.is_at(label):
            table.replace(build_fn(), by_date, label)
        return table.read()


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct dates of ``ts``. The result scales with date range, not row count."""
    return [row[DATE] for row in df.select(reading_date()).distinct().collect()]


def fingerprint(df: DataFrame, *settings: object) -> str:
    """Hash ``settings`` and the contents of ``df`` into a label, ignoring row order."""
    return count_and_fingerprint(df, *settings)[1]


def count_and_fingerprint(df: DataFrame, *settings: object) -> tuple[int, str]:
    """Compute the row count and ``fingerprint`` in a single scan."""
    null_flags = [col(name).isNull() for name in df.columns]
    checksum_expr = F.sum(xxhash64(*df.columns, *null_flags).cast("decimal(38, 0)"))
    row_count, checksum = df.agg(count("*"), checksum_expr).first()
    digest = hashlib.sha256(repr((df.columns, row_count, checksum, settings)).encode())
    return row_count, digest.hexdigest()[:16]
