"""Versioned output folders that retain the full history of their tables.

Spark writes plain Parquet to a new subfolder. A small manifest, published last, lists the folders that make up
the version. An interrupted job therefore never exposes partial results to readers, and no job overwrites or
deletes data. A version references nothing outside its folder. Each folder supports only one writer
at a time.

    <root>/_versions/<number>.json
    <root>/v<number>-<token>/<table>/part-*.parquet
"""

import json
import logging
import uuid
from collections.abc import Mapping
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfwright.primitives import files, key_ranges
from shelfwright.primitives.frames import empty_frame
from shelfwright.primitives.scratch import run_concurrently
from shelfwright.schemas import LONG

log = logging.getLogger(__name__)

# Appending to a table with this many parts compacts the small ones to keep reads cheap.
MAX_PARTS = 24


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a table in a versioned folder.

    Without a `schema`, reads use the schema of the last write. With a `key`, appending is an upsert: each
    append holds one row per key, and the latest row wins. In a `sparse` keyed table, each column is upserted
    independently and null means "unchanged". A table with an `order` is stored sorted so that `find` can
    prune files; in a keyed table, `order` must be a prefix of the key.
    """

    name: str
    schema: StructType | None = None
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    sparse: bool = False
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()


# Maps each table to its replacement DataFrame, or to None to drop it from the new version.
TableReplacements = Mapping[Table, DataFrame | None] | None
TableAppends = Mapping[Table, DataFrame] | None


class JobStep(NamedTuple):
    """A numbered unit of a job, such as a micro-batch, that must be committed only once."""

    job: str
    number: int


@dataclass
class Manifest:
    """Version metadata: each table's parts (oldest first) and latest schema, and each job's last committed step."""

    parts: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)


class VersionedFolder:
    """A snapshot of a folder's tables at the given version, by default the latest. Version 0 is the empty folder."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = str(root)
        self.version = self._latest_version() if version is None else version
        self._manifest = Manifest()
        if self.version:
            self._manifest = Manifest(
                **json.loads(files.read_text(spark, self._manifest_path(self.version)))
            )

    def has(self, table: Table) -> bool:
        return table.name in self._manifest.parts

    def next_step(self, job: str) -> JobStep:
        """Return the step after the job's last committed one. Steps are numbered from 0."""
        return JobStep(job, self._manifest.steps.get(job, -1) + 1)

    def has_done(self, step: JobStep) -> bool:
        return step < self.next_step(step.job)

    def paths(self, table: Table) -> list[str]:
        """Return the paths of the table's parts in this version."""
        return [self._path(part) for part in self._parts(table)]

    def read(self, table: Table) -> DataFrame:
        """Read a table. A table that has a declared schema but was never written is read as empty."""
        if self.has(table):
            return self._rows(table, self._parts(table))
        if table.schema is None:
            raise LookupError(
                f"Version {self.version} of {self.root} has no table {table.name}."
            )
        return empty_frame(self.spark, table.schema)

    def find(self, table: Table, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows of a sorted table that match the materialized `lookup_keys` on the first `order` column.

        If there is a second `order` column, its minimum per key in `lookup_keys` is an inclusive lower bound.
        """
        key_filter = key_ranges.build_key_filter(lookup_keys, table.order)
        schema = table.schema or self._written_schema(table)
        if not (paths := key_ranges.prune_files(self.paths(table), key_filter)):
            return empty_frame(self.spark, schema)
        matches = key_ranges.apply_key_filter(
            self.spark.read.schema(_with_version_field(schema)).parquet(*paths),
            key_filter,
        )
        return (
            _get_latest_rows(matches, table)
            if table.key and len(self._parts(table)) > 1
            else matches.drop("_version")
        )

    def last_written(self, table: Table) -> DataFrame:
        """Return only the rows from the table's latest write, including any audit columns the job added."""
        return self._scan(table, self._parts(table)[-1:], self._written_schema(table))

    def commit(
        self,
        replace: TableReplacements = None,
        append: TableAppends = None,
        step: JobStep | None = None,
    ) -> Self:
        """Atomically commit the next version and advance to it. Other tables carry over unchanged."""
        return self.publish(self.stage(replace, append, step))

    def stage(
        self,
        replace: TableReplacements = None,
        append: TableAppends = None,
        step: JobStep | None = None,
    ) -> Manifest:
        """Write the data for the next version. It is not visible to readers until the manifest is published."""
        replace = dict(replace or {})
        append = dict(append or {})
        version = self.version + 1
        manifest = deepcopy(self._manifest)
        folder = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        for table in replace:
            manifest.parts.pop(table.name, None)
        for table in append:
            if len(self._parts(table)) >= MAX_PARTS:
                manifest.parts[table.name] = self._merge_small_parts(
                    table, f"{folder}/{table.name}-merged"
                )
        if step:
            manifest.steps[step.job] = step.number

        writes = []
        for table, df in (replace | append).items():
            if isinstance(df, DataFrame):
                manifest.parts.setdefault(table.name, []).append(
                    f"{folder}/{table.name}"
                )
                manifest.schemas[table.name] = df.schema.jsonValue()
                writes.append(
                    partial(self._write, table, df, f"{folder}/{table.name}", version)
                )
        run_concurrently(self.spark, *writes)
        return manifest

    def publish(self, manifest: Manifest) -> Self:
        """Make a staged version current. Raises FileExistsError if another writer has committed in the meantime."""
        files.write_text_atomic(
            self.spark,
            self._manifest_path(self.version + 1),
            json.dumps(asdict(manifest)),
        )
        changed_tables = [
            name
            for name, parts in manifest.parts.items()
            if parts != self._manifest.parts.get(name)
        ]
        self.version, self._manifest = self.version + 1, manifest
        log.info(
            "Version %d of %s has new %s",
            self.version,
            self.root,
            ", ".join(changed_tables),
        )
        return self

    def _parts(self, table: Table) -> list[str]:
        return self._manifest.parts.get(table.name, [])

    def _path(self, part: str) -> str:
        return files.join(self.root, part)

    def _written_schema(self, table: Table) -> StructType:
        return StructType.fromJson(self._manifest.schemas[table.name])

    def _rows(self, table: Table, parts: list[str]) -> DataFrame:
        schema = table.schema or self._written_schema(table)
        if not table.key or len(parts) == 1:
            return self._scan(table, parts, schema)
        return _get_latest_rows(
            self._scan(table, parts, _with_version_field(schema)), table
        )

    def _scan(self, table: Table, parts: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.load(
            [self._path(part) for part in parts], table.format, schema
        )

    def _write(self, table: Table, df: DataFrame, part: str, version: int) -> None:
        if table.key:
            df = df.selectExpr("*", f"bigint({version}) AS _version")
        if table.order:
            key_ranges.write_sorted(df, self._path(part), table.order)
        else:
            df.write.save(
                self._path(part),
                table.format,
                partitionBy=list(table.partition_by) or None,
            )

    def _merge_small_parts(self, table: Table, merged: str) -> list[str]:
        """Compact the newer half of the table's parts into one.

        An older part is included only if it is no larger than all newer ones combined, so large parts are
        rarely rewritten.
        """
        parts = self._parts(table)
        sizes = [files.size_in_bytes(self.spark, path) for path in self.paths(table)]
        merge_start = len(parts) // 2
        while merge_start and sizes[merge_start - 1] <= sum(sizes[merge_start:]):
            merge_start -= 1
        self._write(table, self._rows(table, parts[merge_start:]), merged, self.version)
        return [*parts[:merge_start], merged]

    def _manifest_path(self, version: int) -> str:
        return files.join(self.root, "_versions", f"{version:06d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        latest, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._manifest_path(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest


def _with_version_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField("_version", LONG)])


def _get_latest_rows(df: DataFrame, table: Table) -> DataFrame:
    columns = [name for name in df.columns if name != "_version"]
    value_columns = [name for name in columns if name not in table.key]
    if table.sparse:
        agg_exprs = [
            f"max_by({name}, _version) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            for name in value_columns
        ]
    else:
        agg_exprs = [f"max_by({name}, _version) AS {name}" for name in value_columns]
    return df.groupBy(*table.key).agg(*map(F.expr, agg_exprs)).select(*columns)
