"""A job run's own database and folder under the session's shared root."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from fareline.session import shared_root
from fareline.sources.tables import ensure_database


@dataclass(frozen=True)
class Workspace:
    """Tables of one job run: catalog database ``database`` whose tables live
    under ``folder``."""

    spark: SparkSession
    database: str
    folder: str

    @classmethod
    def create(cls, spark: SparkSession, name: str = "trips",
               folder: str | None = None) -> "Workspace":
        tag = uuid.uuid4().hex[:12]
        root = folder or f"{shared_root(spark).rstrip('/')}/{name}-{tag}"
        database = f"{name}_{tag}"
        ensure_database(spark, database, f"{root}/catalog")
        return cls(spark, database, root)

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"
