"""A directory of versioned tables that can be replaced, appended to or dropped during concurrent reads.

Every change is written to a new version directory, which is committed once its marker file exists:

    <root>/<schema>.<table>/000002-replace-<token>-<label>/rows/part-*.parquet
                                                          /summary/part-*.parquet
                                                          /_definition.json
                                                          /_COMPLETE

A table consists of its latest committed `replace` version and any later `append` versions, unless a
`drop` version follows. A job that fails mid-write therefore leaves the previous snapshot active, and
nothing relies on directory renames, which are not atomic on object stores. Names, schemas, layout
and constraints are persisted in the directory, so they are available to later sessions. An `alter`
version holds new constraints and no rows. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import (
    run_concurrently,
    resolve_hadoop_path,
    read_text,
    create_scratch_dir,
    write_text,
)
from fitloom.sources.catalog import ROWS, TableDefinition, coalesce_if_local, unregister
from fitloom.sources.integrity import Constraints, ConstraintViolation
from fitloom.sources.layout import Buckets
from fitloom.sources.tables import SchemaMismatch

MARKER = "_COMPLETE"
DEFINITION = "_definition.json"

# A table committed atomically with the main table, or a function that derives it from the written rows.
Companion = DataFrame | Callable[[DataFrame], DataFrame]

_NAME = re.compile(r"(\w+\.)?\w[\w-]*")

_log = logging.getLogger(__name__)


class MissingTable(LookupError):
    """Raised when a table has no committed version or has been dropped."""


class _TableVersion(NamedTuple):
    number: int
    kind: str
    token: str
    label: str
    folder: str


class Warehouse:
    """Versioned Parquet tables under `root`, named `table` or `schema.table`.

    If `root` is omitted, tables are kept in a scratch directory for the lifetime of the application.
    `label` is recorded on every version written, so a restarted job can tell what it has already built.
    If `views` is set, `register_views` is called after every change to expose it to Spark SQL.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        label: str = "",
        views: bool = False,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_dir(spark)
        self.label = label
        self.views = views
        self._written: dict[str, TableDefinition] = {}

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
        constraints: Constraints | None = None,
        options: Mapping[str, object] | None = None,
        companion_options: Mapping[str, object] | None = None,
        **companions: Companion,
    ) -> DataFrame:
        """Create or replace a table and return a DataFrame over the written files.

        `companions`, such as a model's summary, are committed atomically with the rows. `options` and
        `companion_options` are passed to the respective Parquet writers. `buckets` are persisted with the
        table: appends reuse them, and readers can join and group on the bucket key without a shuffle.
        `constraints` are also persisted: if this or any later write violates them, it raises
        `ConstraintViolation` and leaves the table unchanged.
        """
        if buckets and partition_by:
            raise ValueError("a table is placed either in buckets or in partitions")
        definition = TableDefinition(
            {ROWS: rows.schema.toNullable()}, buckets, tuple(partition_by), constraints
        )
        return self._store(
            name,
            "replace",
            definition,
            rows,
            options or {},
            companions,
            companion_options or {},
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        companion_options: Mapping[str, object] | None = None,
        **companions: Companion,
    ) -> None:
        """Atomically append `rows` to an unpartitioned table, matching columns by position.

        New rows use the table's layout, and existing rows are not rewritten. `companions` are appended
        to the companion tables of the same names in the same commit.
        """
        definition = self.definition(name)
        schema = definition.schemas[ROWS]
        if definition.partition_by:
            raise ValueError(f"{name} is partitioned, and can only be replaced")
        if (
            len(rows.columns) != len(schema)
            or not companions.keys() <= definition.schemas.keys()
        ):
            raise SchemaMismatch(
                f"cannot append {[*rows.columns, *companions]} to {name}{schema.names}"
            )
        aligned_df = rows.toDF(*schema.names).to(schema)
        self._store(
            name,
            "append",
            definition,
            aligned_df,
            {},
            companions,
            companion_options or {},
        )

    def constrain(self, name: str, constraints: Constraints | None) -> None:
        """Replace or remove a table's constraints. Existing rows are validated but not rewritten."""
        definition = self.definition(name)._replace(constraints=constraints)
        if constraints:
            constraints.enforce(name, self.read(name))
        self._publish(name, self._next_folder(name, "alter"), definition)

    def drop(self, name: str) -> None:
        """Drop a table and its companions, if it exists. Data files are retained for active readers."""
        if self.exists(name):
            self._publish(name, self._next_folder(name, "drop"), self.definition(name))

    def read(self, name: str, part: str = ROWS) -> DataFrame:
        """Read a table with its bucketing or partitioning, or read its companion table `part`."""
        versions = self._in_force(name)
        return (
            self._definition_in(versions[0].folder)
            .of_part(part)
            .read(self.spark, _location(versions, part))
        )

    def definition(self, name: str) -> TableDefinition:
        """Return a table's stored schemas, layout and constraints."""
        ddl_versions = [
            version
            for version in self._since_replaced(name)
            if version.kind != "append"
        ]
        return self._definition_in(ddl_versions[-1].folder)

    def tables(self, *schemas: str) -> list[str]:
        """List table names in ascending order, optionally limited to the given schemas."""
        names = (
            name
            for name in self._names()
            if not schemas or name.rpartition(".")[0] in schemas
        )
        return list(filter(self.exists, names))

    def register_views(self, *names: str) -> None:
        """Register each table's current snapshot with Spark SQL, with companions as `<name>_<part>`.

        If `names` is omitted, all tables are registered and dropped ones are unregistered. An unqualified
        name becomes a temporary view in this session. A qualified name becomes an external table in Spark's
        catalog, so with a metastore it is also available to non-Python sessions.
        """
        for name in names or self._names():
            if not self.exists(name):
                self._withdraw(name)
                continue
            versions = self._in_force(name)
            definition = self._definition_in(versions[0].folder)
            for part in definition.schemas:
                part_definition = definition.of_part(part)
                location = _location(versions, part)
                if "." in name:
                    part_definition.register(
                        self.spark,
                        _sql_name(name, part),
                        location,
                        f"{self.root}/_schemas",
                    )
                else:
                    part_definition.read(self.spark, location).createOrReplaceTempView(
                        _sql_name(name, part)
                    )

    def exists(self, name: str) -> bool:
        """Return whether a table has a committed version and has not been dropped since."""
        return self.label_of(name) is not None

    def label_of(self, name: str) -> str | None:
        """Return the label of a table's latest version, or None if the table does not exist."""
        versions = self._versions(name)
        return versions[-1].label if versions and versions[-1].kind != "drop" else None

    def locations(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for use by external readers."""
        return [f"{version.folder}/{ROWS}" for version in self._in_force(name)]

    def num_files(self, name: str) -> int:
        """Return the number of Parquet files in a table."""
        return len(self._matching(f"{_location(self._in_force(name), ROWS)}/*.parquet"))

    def drop_superseded(self, name: str) -> None:
        """Delete a table's superseded versions that were written by this instance.

        The previous snapshot is retained for active readers.
        """
        versions = self._versions(name)
        replace_indices = [
            i for i, version in enumerate(versions) if version.kind == "replace"
        ]
        superseded = versions[: replace_indices[-2]] if len(replace_indices) > 1 else []
        for version in superseded:
            if self._written.pop(version.folder, None):
                self._remove_own(version.folder)

    def _store(
        self,
        name: str,
        kind: str,
        definition: TableDefinition,
        rows: DataFrame,
        options: Mapping[str, object],
        companions: Mapping[str, Companion],
        companion_options: Mapping[str, object],
    ) -> DataFrame:
        """Write and commit a version, and return a DataFrame over that version's rows only."""
        version_dir = self._next_folder(name, kind)

        def write_companion(part: str, df: DataFrame) -> None:
            coalesce_if_local(df).write.options(**companion_options).parquet(
                f"{version_dir}/{part}"
            )

        companion_dfs = {
            part: df for part, df in companions.items() if isinstance(df, DataFrame)
        }
        write_tasks = [
            partial(write_companion, part, df) for part, df in companion_dfs.items()
        ]
        run_concurrently(
            self.spark,
            [
                *write_tasks,
                partial(definition.write, rows, f"{version_dir}/{ROWS}", options),
            ],
        )

        stored_df = definition.read(self.spark, f"{version_dir}/{ROWS}")
        if definition.constraints:
            # Validate the written files, so the source query runs only once and may be nondeterministic.
            try:
                definition.constraints.enforce(
                    name, stored_df, self.read(name) if kind == "append" else None
                )
            except ConstraintViolation:
                self._remove_own(version_dir)
                raise
        for part in companions.keys() - companion_dfs.keys():
            companion_dfs[part] = companions[part](stored_df)
            write_companion(part, companion_dfs[part])
        schemas = {part: df.schema.toNullable() for part, df in companion_dfs.items()}
        self._publish(
            name,
            version_dir,
            definition._replace(schemas={**definition.schemas, **schemas}),
        )
        return stored_df

    def _remove_own(self, version_dir: str) -> None:
        """Delete a version directory created by this instance."""
        file_system, path = resolve_hadoop_path(self.spark, version_dir)
        file_system.delete(path, True)

    def _next_folder(self, name: str, kind: str) -> str:
        next_version = (
            max((version.number for version in self._versions(name)), default=0) + 1
        )
        return f"{self.root}/{name}/{next_version:06d}-{kind}-{uuid.uuid4().hex[:8]}-{self.label}"

    def _publish(
        self, name: str, version_dir: str, definition: TableDefinition
    ) -> None:
        write_text(self.spark, f"{version_dir}/{DEFINITION}", definition.to_json())
        write_text(self.spark, f"{version_dir}/{MARKER}", "")
        self._written[version_dir] = definition
        _log.info("stored %s", version_dir)
        if self.views:
            self.register_views(name)

    def _withdraw(self, name: str) -> None:
        """Unregister a dropped table and its companions from Spark SQL."""
        versions = self._versions(name)
        if not versions:
            raise MissingTable(f"no table {name} in {self.root}")
        unregister_fn = (
            partial(unregister, self.spark)
            if "." in name
            else self.spark.catalog.dropTempView
        )
        for part in self._definition_in(versions[-1].folder).schemas:
            unregister_fn(_sql_name(name, part))

    def _definition_in(self, version_dir: str) -> TableDefinition:
        if version_dir in self._written:
            return self._written[version_dir]
        if self._matching(f"{version_dir}/{DEFINITION}"):
            return TableDefinition.from_json(
                read_text(self.spark, f"{version_dir}/{DEFINITION}")
            )
        # Release 0.1 wrote no definition files, so infer the schemas from Parquet.
        parts = (path.getName() for path in self._matching(f"{version_dir}/[^_.]*"))
        return TableDefinition(
            {
                part: self.spark.read.parquet(f"{version_dir}/{part}").schema
                for part in parts
            }
        )

    def _in_force(self, name: str) -> list[_TableVersion]:
        return [
            version for version in self._since_replaced(name) if version.kind != "alter"
        ]

    def _since_replaced(self, name: str) -> list[_TableVersion]:
        versions = self._versions(name)
        if not versions or versions[-1].kind == "drop":
            raise MissingTable(f"no table {name} in {self.root}")
        last_replace_index = max(
            i for i, version in enumerate(versions) if version.kind == "replace"
        )
        return versions[last_replace_index:]

    def _versions(self, name: str) -> list[_TableVersion]:
        if not _NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a name like table or schema.table")
        versions = []
        for marker in self._matching(f"{self.root}/{name}/*/{MARKER}"):
            dir_name = marker.getParent().getName()
            number, *metadata = dir_name.split("-", 3)
            versions.append(
                _TableVersion(int(number), *metadata, f"{self.root}/{name}/{dir_name}")
            )
        return sorted(versions)

    def _names(self) -> list[str]:
        """List the names of all committed tables, including dropped ones."""
        return sorted(
            {
                path.getParent().getParent().getName()
                for path in self._matching(f"{self.root}/*/*/{MARKER}")
            }
        )

    def _matching(self, pattern: str) -> list:
        """Return the Hadoop paths that match a glob pattern."""
        file_system, path = resolve_hadoop_path(self.spark, pattern)
        return [status.getPath() for status in file_system.globStatus(path) or ()]


def _location(versions: Sequence[_TableVersion], part: str) -> str:
    """Build one glob matching `part` in exactly these versions, since a catalog table has only one location."""
    if len(versions) == 1:
        return f"{versions[0].folder}/{part}"
    prefixes = ",".join(
        f"{version.number:06d}-{version.kind}-{version.token}" for version in versions
    )
    return f"{versions[0].folder.rpartition('/')[0]}/{{{prefixes}}}-*/{part}"


def _sql_name(name: str, part: str) -> str:
    return name if part == ROWS else f"{name}_{part}"
