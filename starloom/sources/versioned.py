"""A Parquet table with atomic commits to new folders, so an interrupted job cannot corrupt it."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.operators.projection import union_all
from starloom.session import estimate_size_in_bytes, single_use_shuffles
from starloom.sources.filesystem import VersionedJson

# Number of layers with equal commit counts to merge into one. This keeps the layer count low and
# write amplification logarithmic. The base layer, usually the largest, is excluded.
LAYERS_PER_MERGE = 16
# Compact a keyed table once its deltas reach this many commits and half the base layer's size.
COMMITS_PER_COMPACTION = 4


class _Layer(NamedTuple):
    folder: str
    commits: int


class VersionedTable:
    """A table stored as layers of Parquet files, with a manifest listing the active layers.

    A commit writes only the new rows to a new folder, then publishes a new manifest. Until then,
    readers see the previous snapshot. Commits upsert by ``keys`` if given, and append otherwise.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | None = None,
    ):
        """Open the table at ``path``. With a ``schema``, a table without commits reads as empty."""
        self._spark = spark
        self._path = path
        self._manifests = VersionedJson(spark, posixpath.join(path, "manifests"))
        self._manifest = self._manifests.latest() or {
            "keys": list(keys),
            "schema": schema.jsonValue() if schema else None,
            "layers": [],
            "notes": {},
        }

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return sum(layer.commits for layer in self._layers)

    @property
    def notes(self) -> dict[str, Any]:
        """Small metadata values committed with the rows, such as the last batch ID."""
        return self._manifest["notes"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the last committed batch, which indicates a replay."""
        return self.notes.get("batch") == batch_id

    def seed(self, load_initial_rows: Callable[[], DataFrame]) -> VersionedTable:
        """Commit ``load_initial_rows()`` unless the table is already initialized."""
        if not self.version:
            self.commit(load_initial_rows())
        return self

    def commit(
        self, df: DataFrame, deleted_keys: DataFrame | None = None, **metadata: Any
    ) -> None:
        """Atomically write ``df``, delete ``deleted_keys`` and update the commit metadata.

        In a keyed table, keys must be unique across ``df`` and ``deleted_keys``.
        """
        schema = self._manifest["schema"] or df.schema.jsonValue()
        if deleted_keys is not None and self.version:
            df = union_all(df, deleted_keys.withColumn("_removed", F.lit(True)))
        layer = self._write(
            df.withColumn("_version", F.lit(self.version + 1)), commits=1
        )
        self._publish(
            schema=schema,
            layers=[*self._layers, layer],
            notes={**self.notes, **metadata},
        )
        if self._is_worth_compacting():
            self.compact()
        self._merge_recent_layers()

    def overwrite(self, df: DataFrame, **metadata: Any) -> None:
        """Atomically replace all rows with ``df`` and update the commit metadata."""
        version = self.version + 1
        layer = self._write(df.withColumn("_version", F.lit(version)), commits=version)
        self._publish(
            schema=df.schema.jsonValue(),
            layers=[layer],
            notes={**self.notes, **metadata},
        )

    def read(self) -> DataFrame:
        """Read the table as of its last commit."""
        keys = self._manifest["keys"]
        if not keys or len(self._layers) < 2:
            return self.appended_since(0)
        base_df = self._scan(self._layers[:1])
        delta_df = self._scan(self._layers[1:])
        unchanged_df = base_df.join(delta_df.select(*keys), keys, "left_anti")
        upserted_df = self._newest(delta_df).where(F.isnull("_removed"))
        return unchanged_df.unionByName(upserted_df).select(*self._schema.names)

    def appended_since(self, version: int) -> DataFrame:
        """Return the rows added to an append-only table after ``version``."""
        end_versions = accumulate(layer.commits for layer in self._layers)
        newer_layers = [
            layer
            for layer, end_version in zip(self._layers, end_versions)
            if end_version > version
        ]
        return (
            self._scan(newer_layers)
            .where(F.col("_version") > version)
            .select(*self._schema.names)
        )

    def compact(self) -> None:
        """Rewrite a keyed table as a single layer to speed up reads."""
        if self._manifest["keys"] and len(self._layers) > 1:
            df = self.read().withColumn("_version", F.lit(self.version))
            self._publish(layers=[self._write(df, self.version)])

    @property
    def _layers(self) -> list[_Layer]:
        return [_Layer(*entry) for entry in self._manifest["layers"]]

    @property
    def _schema(self) -> StructType:
        if self._manifest["schema"] is None:
            raise FileNotFoundError(f"No table has been committed at {self._path}")
        return StructType.fromJson(self._manifest["schema"])

    def _is_worth_compacting(self) -> bool:
        base, *deltas = self._layers
        if (
            not self._manifest["keys"]
            or self.version - base.commits < COMMITS_PER_COMPACTION
        ):
            return False
        return 2 * estimate_size_in_bytes(self._scan(deltas)) >= estimate_size_in_bytes(
            self._scan([base])
        )

    def _merge_recent_layers(self) -> None:
        older = self._layers[:-LAYERS_PER_MERGE]
        recent = self._layers[-LAYERS_PER_MERGE:]
        if older and recent[0].commits == recent[-1].commits:
            df = self._scan(recent)
            df = self._newest(df) if self._manifest["keys"] else df
            self._publish(
                layers=[*older, self._write(df, recent[0].commits * len(recent))]
            )
            self._merge_recent_layers()

    def _newest(self, delta_df: DataFrame) -> DataFrame:
        keys = self._manifest["keys"]
        value_cols = [name for name in delta_df.columns if name not in keys]
        return delta_df.groupBy(*keys).agg(
            *[F.max_by(name, "_version").alias(name) for name in value_cols]
        )

    def _scan(self, layers: Sequence[_Layer]) -> DataFrame:
        schema = self._schema.add("_version", "integer").add("_removed", "boolean")
        if not layers:
            return self._spark.createDataFrame(
                to_arrow_schema(schema).empty_table(), schema
            )
        folders = [posixpath.join(self._path, layer.folder) for layer in layers]
        return self._spark.read.schema(schema).parquet(*folders)

    def _write(self, df: DataFrame, commits: int) -> _Layer:
        layer = _Layer(f"layer-{uuid4().hex}", commits)
        with single_use_shuffles(df.sparkSession):
            df.write.parquet(posixpath.join(self._path, layer.folder))
        return layer

    def _publish(self, **updates: Any) -> None:
        manifest = {**self._manifest, **updates}
        self._manifests.append(manifest)
        self._manifest = manifest
