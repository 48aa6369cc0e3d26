"""Read and write CSV lists for manual review. Each has a ``URL`` column, ready for loading."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.sources.filesystem import literal
from rostersift.sources.versions import list_live_versions, new_version

# Spark's defaults would escape with backslashes, drop NUL characters and trim values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvList:
    """The schema of a CSV list, as a (name, data type, header) tuple per column."""

    columns: tuple[tuple[str, str, str], ...]

    def write(self, df: DataFrame, folder: str, order_by: list[Column | str]) -> str:
        """Replace the list in ``folder`` and return the path of its part files.

        The output is range-partitioned by ``order_by``, so a large account spans several files
        and reading the files in name order preserves the sort order.
        """
        output_columns = [F.col(name).alias(header) for name, _, header in self.columns]
        # Break ties by source partition so that a skewed sort key can span several part files.
        sorted_df = df.withColumn("came_from", F.spark_partition_id()).orderBy(
            *order_by, "came_from"
        )
        with new_version(df.sparkSession, folder) as path:
            sorted_df.select(*output_columns).write.options(**_CSV_OPTIONS).csv(path)
        return path

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the latest list written to the folder ``path``, or a manually edited copy."""
        schema = ", ".join(
            f"`{header}` {data_type}" for _, data_type, header in self.columns
        )
        reader = spark.read.schema(schema).options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False
        )
        df = reader.csv(list(map(literal, list_live_versions(spark, path) or [path])))
        # Lists never contain null strings, but Spark reads empty strings as null.
        return df.toDF(*(name for name, _, _ in self.columns)).fillna("")


# Both lists have the headers their consumers expect, followed by the row's account or crawl ID.
CANDIDATE_LIST = CsvList(
    (
        ("from_name", "string", "from name"),
        ("from_count", "bigint", "from count"),
        ("url", "string", "URL"),
        ("account_id", "bigint", "account_id"),
    )
)
PROFILE_LIST = CsvList(
    (
        ("name", "string", "Name"),
        ("url", "string", "URL"),
        ("location", "string", "Location"),
        ("crawl_id", "bigint", "crawl_id"),
    )
)
