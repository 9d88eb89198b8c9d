"""File-system helpers and append-only table generations on Parquet.

Plain Parquet has no upsert, so every stored table here is a folder of
immutable generations. A generation is written once, by one Spark job, and
only counts once its commit marker exists. Readers union the live
generations: the latest ``base`` generation and every later ``append``
generation (or the seed paths and every append when no base exists yet).
Replacing a table writes a new base; nothing is overwritten in place, so a
plan never writes the path it reads. A ``patch`` generation replaces only
the partitions it holds: rows of those partitions in earlier generations
are skipped by partition filters, so rewriting one day touches one day.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the folder of a partition without a value is named.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

_GENERATION = re.compile(r"^gen=(\d{12})-(base|append|patch)$")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on the cluster's file system."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def committed_folders(spark: SparkSession, marker_glob: str) -> list[str]:
    """Folders holding a file that matches ``marker_glob`` (such as
    ``root/gen=*/_SUCCESS``), found by one glob call."""
    fs, jpath = _fs_path(spark, marker_glob)
    statuses = fs.globStatus(jpath)
    if statuses is None:
        return []
    return [str(status.getPath().getParent().toString()) for status in statuses]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made in this run."""
    fs, jpath = _fs_path(spark, path)
    fs.delete(jpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty if it is absent."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))


def read_parquet_or_empty(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema; an absent table reads as empty."""
    if path is None or not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Generation:
    index: int
    kind: str
    path: str


class GenerationTable:
    """A table kept as append-only generations of Parquet files.

    ``seeds`` are read-only input paths that form the table until the first
    base generation is written; they are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        seeds: tuple[str, ...] = (),
        partition_by: dict | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.seeds = tuple(seeds)
        # Partition columns derived at write time: name -> Column expression.
        self.partition_by = dict(partition_by or {})

    def generations(self) -> list[Generation]:
        """Committed generations, oldest first: one glob over the commit
        markers, so the cost does not grow by a round trip per generation."""
        found = []
        for folder in committed_folders(self.spark, f"{self.root}/gen=*/_SUCCESS"):
            name = folder.rstrip("/").rsplit("/", 1)[-1]
            match = _GENERATION.match(name)
            if match:
                found.append(Generation(int(match.group(1)), match.group(2), f"{self.root}/{name}"))
        return sorted(found, key=lambda g: g.index)

    def _live(self, before: int | None = None) -> list[tuple[int, str, str]]:
        """Live (index, kind, path) items; seeds count as index 0."""
        gens = [g for g in self.generations() if before is None or g.index < before]
        bases = [g for g in gens if g.kind == "base"]
        if bases:
            last = bases[-1].index
            return [(g.index, g.kind, g.path) for g in gens if g.index >= last]
        seeds = [(0, "seed", p) for p in self.seeds if path_exists(self.spark, p)]
        return seeds + [(g.index, g.kind, g.path) for g in gens]

    def live_paths(self, before: int | None = None) -> list[str]:
        """Paths of the live generations; ``before`` ignores generations at or
        after that index, so a replayed write never reads its own output."""
        return [path for _, _, path in self._live(before)]

    def exists(self) -> bool:
        return bool(self.live_paths())

    def _partition_values(self, path: str) -> set[str]:
        (name,) = self.partition_by
        prefix = f"{name}="
        return {c[len(prefix):] for c in list_children(self.spark, path) if c.startswith(prefix)}

    def has_live_seed(self) -> bool:
        return any(kind == "seed" for _, kind, _ in self._live())

    def dirty_partitions(self) -> set[str]:
        """Partition values appended since they were last replaced (by a
        base or a patch generation)."""
        live = self._live()
        patches = [(i, self._partition_values(p)) for i, kind, p in live if kind == "patch"]
        dirty: set[str] = set()
        for index, kind, path in live:
            if kind != "append":
                continue
            covered = set().union(*[v for j, v in patches if j > index]) if patches else set()
            dirty |= self._partition_values(path) - covered
        return dirty

    def read(self, before: int | None = None, after: int | None = None, partitions: set[str] | None = None) -> DataFrame:
        """The live rows, with the table's schema; empty when nothing is stored.

        ``after`` skips generations at or below that index (and the seeds).
        ``partitions`` reads only those partitions' files.
        Generations that need the same partition filter are read in one
        scan, so a table of many small generations stays one plan node per
        filter rather than one per generation.
        """
        live = [item for item in self._live(before) if after is None or item[0] > after]
        patches = [(i, self._partition_values(p)) for i, kind, p in live if kind == "patch"]
        groups: dict[tuple, list[str]] = {}
        for index, kind, path in live:
            replaced = set().union(*[values for j, values in patches if j > index]) if patches else set()
            groups.setdefault((kind == "seed", tuple(sorted(replaced))), []).append(path)
        frames = [self._read_many(paths, seed, set(replaced), partitions) for (seed, replaced), paths in groups.items()]
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def _read_many(self, paths: list[str], seed: bool, replaced: set[str], partitions: set[str] | None) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not seed:
            # Generation folders are named ``gen=...`` under the root, so one
            # scan can cover many of them (the extra column is dropped below).
            reader = reader.option("basePath", self.root)
            frame = reader.parquet(*paths)
        else:
            frame = reader.parquet(*paths)
        if replaced or partitions is not None:
            (name,) = self.partition_by
            part = F.coalesce((self.partition_by[name] if seed else F.col(name)).cast("string"), F.lit(_NO_VALUE))
            if partitions is not None:
                frame = frame.where(part.isin(sorted(partitions)))
            frame = frame.where(~part.isin(sorted(replaced)))
        return frame.select(*[f.name for f in self.schema.fields])

    def next_index(self) -> int:
        gens = self.generations()
        return gens[-1].index + 1 if gens else 1

    def _write(self, df: DataFrame, kind: str, index: int | None) -> str:
        idx = self.next_index() if index is None else index
        path = f"{self.root}/gen={idx:012d}-{kind}"
        out = df.select(*[f.name for f in self.schema.fields])
        for name, expr in self.partition_by.items():
            out = out.withColumn(name, expr)
        writer = out.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        return path

    def append(self, df: DataFrame, index: int | None = None) -> str:
        """Write rows as a new append generation.

        Passing an explicit ``index`` (for example a stream's batch id) makes
        the write idempotent: replaying it rewrites the same generation.
        """
        return self._write(df, "append", index)

    def replace(self, df: DataFrame, index: int | None = None) -> str:
        """Write rows as a new base generation that supersedes all earlier ones."""
        return self._write(df, "base", index)

    def replace_partitions(self, df: DataFrame, index: int | None = None) -> str:
        """Write rows as a patch: every partition it holds replaces the same
        partition of all earlier generations; other partitions are kept."""
        if len(self.partition_by) != 1:
            raise ValueError("partition replacement needs exactly one partition column")
        return self._write(df, "patch", index)
