"""A directory of versioned Parquet tables that jobs write to.

Plain Parquet cannot be updated in place, so every write goes to a new numbered directory:

    <table>/<version>-<replace or append>-<label>/

A write is committed once Spark creates its _SUCCESS marker. Writes are therefore atomic for readers, and a job can
read the table it is replacing. Nothing is ever deleted. Each table supports only one writer at a time.
"""

from collections.abc import Collection
from copy import copy
from itertools import takewhile
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from hearthline.schemas import SCHEMAS
from hearthline.sources.files import glob_paths
from hearthline.sources.layout import LAYOUTS, TableLayout
from hearthline.sources.scratch import new_scratch_path
from hearthline.sources.tables import empty_table, read_table, table_path

_REPLACE, _APPEND = "replace", "append"


class TableCommit(NamedTuple):
    """A committed write to a table."""

    path: str
    mode: str
    label: str


def _get_active_commits(commits: list[TableCommit]) -> list[TableCommit]:
    """Return the latest replace commit, if any, and all subsequent appends."""
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.mode == _REPLACE),
            default=0,
        ) :
    ]


class Table:
    """A versioned Parquet table in a warehouse.

    A write can have a label, such as a micro-batch ID, that acts as an idempotency key. Each label is committed
    only once, so a job can safely retry its writes after a failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        seed_dir: str | None,
        layout: TableLayout | None,
    ):
        self.spark = spark
        self.name = name
        self.layout = layout
        self.path = f"{root}/{name}"
        self._seed_dir = seed_dir

    def writes(self) -> list[TableCommit]:
        """Return the committed writes, oldest first."""
        markers = glob_paths(self.spark, f"{self.path}/[0-9]*/_SUCCESS")
        commit_dirs = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return [
            TableCommit(path, *path.rpartition("/")[2].split("-", 2)[1:])
            for path in commit_dirs
        ]

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first, with an empty string for each unlabelled commit."""
        return [commit.label for commit in self.writes()]

    def superseded_files(self) -> list[str]:
        """Return glob patterns for superseded data files that a retention policy may delete.

        Their directories and _SUCCESS markers must be kept, since they record which labels have been committed.
        """
        commits = self.writes()
        return [
            f"{commit.path}/*.parquet"
            for commit in commits[: len(commits) - len(_get_active_commits(commits))]
        ]

    def exists(self, before: str | None = None) -> bool:
        """Return whether the table has seed data or a commit, optionally prior to the commit labelled `before`."""
        return self._has_seed() or bool(self._writes_before(before))

    def create(self, like: DataFrame) -> None:
        """Create an empty table with the schema of `like` if the table does not exist."""
        if not self.exists():
            self.replace(like.limit(0))

    def read(
        self,
        before: str | None = None,
        like: DataFrame | None = None,
        appends: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding the commit labelled `before` if that commit exists.

        A missing table reads as empty if it has a declared schema or `like` supplies one.
        If `appends` is given, append commits with other labels are pruned without listing their data files.
        """
        commits = _get_active_commits(self._writes_before(before))
        if appends is not None:
            commits = [
                commit
                for commit in commits
                if commit.mode == _REPLACE or commit.label in appends
            ]
        return self._rows(commits, like)

    def seed(self) -> DataFrame:
        """Return the table's initial rows, before any commit."""
        return self._rows([], None)

    def written(self, label: str) -> DataFrame:
        """Return the rows written by the commit with the given label."""
        if commits := [commit for commit in self.writes() if commit.label == label]:
            return self._scan(commits)
        raise FileNotFoundError(
            f"The table at {self.path} has no write labelled {label}."
        )

    def ranged_like(self, *tables: DataFrame) -> Self:
        """Return a copy that range-partitions writes based on stored tables with similar keys.

        This avoids computing the output rows twice.
        """
        table_copy = copy(self)
        table_copy.layout = self.layout and self.layout.ranged_like(*tables)
        return table_copy

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the written rows.

        Columns outside the table's declared schema, such as a per-row change type, are stored and returned,
        but omitted from later reads of the table.
        """
        return self._write(df, _REPLACE, label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        return self._write(df, _APPEND, label)

    def compact(self, beyond: int = 1) -> None:
        """Compact the table into a single commit if it has more than `beyond` active commits."""
        if len(_get_active_commits(self.writes())) > beyond:
            self.replace(self.read())

    def _writes_before(self, label: str | None) -> list[TableCommit]:
        return list(takewhile(lambda commit: commit.label != label, self.writes()))

    def _has_seed(self) -> bool:
        return self._seed_dir is not None and bool(
            glob_paths(self.spark, table_path(self._seed_dir, self.name))
        )

    def _rows(self, commits: list[TableCommit], like: DataFrame | None) -> DataFrame:
        if all(commit.mode == _APPEND for commit in commits) and self._has_seed():
            seed = read_table(self.spark, self._seed_dir, self.name)
            return seed.unionByName(self._scan(commits)) if commits else seed
        if commits:
            return self._scan(commits)
        if like is None and self.name not in SCHEMAS:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return empty_table(
            self.spark, SCHEMAS[self.name] if like is None else like.schema
        )

    def _scan(self, commits: list[TableCommit]) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[self.name])
            if self.name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(*(commit.path for commit in commits))

    def _write(self, df: DataFrame, mode: str, label: str | None) -> DataFrame:
        path = next(
            (commit.path for commit in self.writes() if commit.label == label), None
        )
        if path is None:
            version_dirs = glob_paths(self.spark, f"{self.path}/[0-9]*")
            version = (
                int(version_dirs[-1].rpartition("/")[2].partition("-")[0]) + 1
                if version_dirs
                else 1
            )
            path = f"{self.path}/{version:08d}-{mode}-{label or ''}"
            writer = self.layout.writer(df) if self.layout else df.write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


class Warehouse:
    """A directory of tables.

    Until it is first replaced, each table is seeded from the table of the same name in the read-only `seed_dir`.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        if seed_dir is not None and not glob_paths(spark, seed_dir):
            raise FileNotFoundError(f"There is no data folder at {seed_dir}.")
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir

    @classmethod
    def scratch(cls, spark: SparkSession, seed_dir: str | None = None) -> Self:
        """Create a warehouse in scratch storage, to dry-run a job against the tables in `seed_dir`."""
        return cls(spark, new_scratch_path(spark, "warehouse"), seed_dir)

    def table(self, name: str, layout: TableLayout | None = None) -> Table:
        """Return a handle to the named table, which need not exist yet. `layout` overrides its default layout."""
        return Table(
            self.spark, self.root, name, self.seed_dir, layout or LAYOUTS.get(name)
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, alongside the tables it writes."""
        return f"{self.root}/checkpoints/{stream_name}"
