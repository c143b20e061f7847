"""Several tables published together as one release.

Replacing tables one after another lets readers meet new rows in one table and old ones in the next.
Here every release has its own folder, and a log names the folder that readers take. Adding one row
to that log switches all tables at once; until then, and after a stop part way, readers see the
release before.

A release in the making takes the number after the latest published one. If a run stops, the next
one writes the same folder again, table by table, so nothing of the stopped attempt is left in what
it publishes. There must be one publisher at a time. Earlier releases are kept; readers that began
before a switch finish on the files they began with.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import describe
from tidemark.sources.targets import Target, is_missing, replace_table

_LOG = T.StructType([T.StructField("release", T.LongType(), False)])


class Releases:
    """The releases of a fixed set of tables under the folder ``location``.

    ``schemas`` gives each table's columns; a table that got no rows reads as empty.
    """

    def __init__(self, spark: SparkSession, location: str, schemas: Mapping[str, T.StructType]):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schemas = dict(schemas)

    def published(self) -> int:
        """The number of the release that readers see; 0 before the first."""
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.location}/published")
        except AnalysisException as err:
            if is_missing(err):
                return 0
            raise
        return log.agg(F.max("release")).first()[0] or 0

    def target(self, table: str, release: int) -> Target:
        """Where a release keeps a table."""
        return Target(f"{self.location}/release-{release}/{table}")

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Write every table of the next release, then switch readers to it; returns its number.

        If a table cannot be written the error is raised and readers stay on the release before.
        """
        if set(tables) != set(self.schemas):
            raise ValueError(f"a release holds exactly the tables {sorted(self.schemas)}, not {sorted(tables)}")
        release = self.published() + 1
        for name, rows in tables.items():
            describe(self.spark, f"write {name} of release {release}")
            replace_table(rows.select(*self.schemas[name].names), self.target(name, release))
        log = self.spark.createDataFrame([(release,)], _LOG).coalesce(1)
        log.write.mode("append").parquet(f"{self.location}/published")
        return release

    def read(self, release: int | None = None) -> dict[str, DataFrame]:
        """All tables of the published release, or of an earlier one. The release is looked up once, so the
        tables belong together even if another one is published meanwhile."""
        release = self.published() if release is None else release
        if not release:
            return {name: self.spark.createDataFrame([], schema) for name, schema in self.schemas.items()}
        return {name: self.spark.read.schema(schema).parquet(self.target(name, release).location)
                for name, schema in self.schemas.items()}
