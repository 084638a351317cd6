"""A registry of saved models, their error metrics and the current serving version."""

from __future__ import annotations

import posixpath
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from starloom.models.factors import FactorModel
from starloom.sources.filesystem import VersionedJson, write_json


class ModelRegistry:
    """Stores each model version in its own directory, so a serving model is never overwritten."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self._spark = spark
        self._folder = root_dir

    def new_version(self, label: str) -> str:
        return f"{label}-{uuid4().hex[:12]}"

    def path(self, version: str) -> str:
        return posixpath.join(self._folder, version)

    def record_errors(self, version: str, metrics: dict[str, Any]) -> None:
        write_json(
            self._spark, posixpath.join(self.path(version), "errors.json"), metrics
        )

    def promote(self, version: str) -> None:
        """Atomically switch serving to ``version``, preserving the promotion history."""
        VersionedJson(self._spark, self.path("serving")).append({"version": version})

    def serving_version(self) -> str | None:
        record = VersionedJson(self._spark, self.path("serving")).latest()
        return record and record["version"]

    def load_serving(self) -> FactorModel:
        version = self.serving_version()
        if version is None:
            raise FileNotFoundError(f"No model serves from {self._folder}")
        return FactorModel.load(self._spark, self.path(version))
