"""Catalog tables: create, append by name, overwrite by position, preview and describe.

The two-column table (``first STRING, second STRING``) is created in the session's catalog
as an external table whose files live in a folder the caller chooses. Writes go through
``insertInto``, which matches columns by position, so appends first select the target's
columns by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedflow.functions.text import WHITE_SPACE

TWO_COLUMNS = StructType(
    [StructField("first", StringType(), True), StructField("second", StringType(), True)]
)


def create_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType = TWO_COLUMNS,
    source: str = "parquet",
) -> DataFrame:
    """Create an empty table; it is an error if the table already exists."""
    return spark.catalog.createTable(name, path=path, source=source, schema=schema)


def append_by_name(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by name."""
    target = df.sparkSession.table(name).columns
    df.select(*target).write.insertInto(name)


def overwrite_by_position(df: DataFrame, name: str) -> None:
    """Replace all rows of a table with ``df``'s rows, columns matched by position."""
    df.write.insertInto(name, overwrite=True)


def print_preview_and_schema(df: DataFrame, rows: int = 20, width: int = 20) -> None:
    """Print up to ``rows`` rows with cells cut to ``width`` characters, then the schema tree."""
    df.show(rows, truncate=width)
    df.printSchema()


def describe_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: name, 1-based position, column, type, nullability."""
    rows = [
        (table_name, position, field.name, field.dataType.simpleString(), field.nullable)
        for table_name, df in tables.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows,
        "table_name string, position int, col_name string, data_type string, nullable boolean",
    )


def columns_of(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Top-level columns of a DataFrame as rows of ``col_name`` and ``data_type``."""
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return spark.createDataFrame(rows, "col_name string, data_type string")


def _normalise(col: str) -> F.Column:
    trimmed = F.regexp_replace(F.col(col), rf"(?U)^{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")
    upper = F.upper(trimmed)
    return F.when(upper != "", upper)


def title_counts(roster: DataFrame) -> DataFrame:
    """People per job title, case and padding ignored; blank titles form one NULL group."""
    return roster.groupBy(_normalise("second").alias("title")).agg(F.count(F.lit(1)).alias("rows"))


def dedupe_pairs(roster: DataFrame) -> DataFrame:
    """Distinct normalised (first, second) pairs with the number of input rows for each."""
    return roster.groupBy(_normalise("first").alias("first"), _normalise("second").alias("second")).agg(
        F.count(F.lit(1)).alias("copies")
    )


def label_agreement(labels: DataFrame) -> DataFrame:
    """Per judged status: judgements, positives, annotators, majority and unanimity."""
    judged = labels.filter(F.col("relevant").isNotNull())
    summary = judged.groupBy("status_id").agg(
        F.count(F.lit(1)).alias("judgements"),
        F.count_if(F.col("relevant")).alias("positives"),
        F.countDistinct("annotator").alias("annotators"),
    )
    positives, total = F.col("positives"), F.col("judgements")
    majority = F.when(positives * 2 > total, F.lit(True)).when(positives * 2 < total, F.lit(False))
    unanimous = (positives == 0) | (positives == total)
    return summary.select(
        "status_id", "judgements", "positives", "annotators", majority.alias("majority"),
        unanimous.alias("unanimous"),
    )
