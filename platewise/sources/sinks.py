"""Writers for job outputs.

Every write goes to a path that does not exist yet (``errorifexists``), so a job never removes
data it did not make in the same run. The written table is read back, which also cuts the
lineage of what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new path and return the table read back from it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


#: CSV as spreadsheets and dashboards read it: quotes are doubled, outer blanks belong to the text.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header row to a new path; ``read_csv`` gives the same rows back.

    A null is an empty field, an empty text is a pair of quotes. The table needs two columns or
    more, since a line that holds one empty field counts as no line.
    """
    if len(df.columns) < 2:
        raise ValueError(f"a CSV file needs two columns or more, got {df.columns}")
    df.write.mode("errorifexists").options(**CSV_FORMAT).csv(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text column as a text file, one row per line."""
    df.select(column).write.mode("errorifexists").text(path)


def write_lines(spark: SparkSession, lines: list[str], path: str) -> None:
    """Write a short text, such as the rules of a tree, as one file with its lines in order."""
    rows = spark.createDataFrame(list(enumerate(lines)), "place int, line string")
    write_text_lines(rows.coalesce(1).sortWithinPartitions("place"), "line", path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint root and read it back.

    Used where a plan is read several times (model fits): the input is computed once, and
    the lineage is cut at a table every executor can read after a lost executor.
    """
    from platewise.session import checkpoint_root, new_run_dir

    spark = df.sparkSession
    path = new_run_dir(spark, name, root=f"{checkpoint_root(spark)}/tables")
    return write_parquet(df, path)
