"""Read from and write to a relational database using Spark's JDBC connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """JDBC connection settings with read and write helpers.

    ``options`` holds Spark JDBC options, such as ``user`` and ``password``, and is excluded from the repr to keep it
    out of logs. ``connections`` limits the number of concurrent tasks in a read or write.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an embedded in-memory Derby database. It has no server, so it only works in local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "executors cannot reach a database in this process; pass one that has a JDBC URL"
            )
        java_system = getattr(spark._jvm, "java.lang.System")
        java_system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:star_{uuid4().hex};create=true")

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite a table, creating it if missing. An existing table is truncated to preserve its grants."""
        defaults = {
            "truncate": "true",
            "numPartitions": self.connections,
            "batchsize": self.batch_size,
        }
        options = {**defaults, **self.options, "url": self.url, "dbtable": table}
        rows.write.format("jdbc").options(**options).mode("overwrite").save()

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table over a single connection, or in parallel if ``split_by`` names a numeric partition column."""
        options = {"fetchsize": self.batch_size, "preferTimestampNTZ": "true"}
        if split_by:
            bounds_query = f'SELECT MIN("{split_by}") AS least_value, MAX("{split_by}") AS greatest_value FROM {table}'
            lower_bound, upper_bound = (
                bound or 0 for bound in self.query(spark, bounds_query).first()
            )
            range_options = {
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
                "numPartitions": self.connections,
            }
            options |= {"partitionColumn": split_by, **range_options}
        options |= {**self.options, "url": self.url, "dbtable": table}
        return spark.read.format("jdbc").options(**options).load()

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a SQL query down to the database and return the result."""
        return (
            spark.read.format("jdbc")
            .options(**{**self.options, "url": self.url, "query": sql})
            .load()
        )
