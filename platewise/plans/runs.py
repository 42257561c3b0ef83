"""One run of the jobs: a folder in which every table and model is made once.

Jobs ask the run for a table or a model by name. The first that asks makes and writes it; later ones,
and a run continued after a stop, read it back. So a model is fitted once, however many jobs
and reports use it. The folder holds:

* ``<name>`` — each table as Parquet; models are tables of one row with the model as JSON;
* ``finished`` — one record per table, added when it is complete.

A table that was being written when a run stopped has no record; it is written again to another folder
beside it. Nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise.operators.linear import LinearModel
from platewise.operators.tree import TreeModel
from platewise.session import new_run_dir
from platewise.sources.sinks import write_csv, write_parquet
from platewise.sources.tables import read_csv, read_optional

Model = TypeVar("Model", LinearModel, TreeModel)


class Run:
    """The tables and models of one run, by name."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        records = read_optional(spark, f"{self.path}/finished")
        self.finished: dict[str, str] = {} if records is None else {r.nombre: r.ruta for r in records.collect()}

    def _written(self, name: str, write: Callable[[str], object]) -> None:
        path = f"{self.path}/{name}"
        try:
            write(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            path += f"-{uuid.uuid4().hex[:8]}"  # what is there was left by a run that stopped
            write(path)
        self.spark.createDataFrame([(name, path)], "nombre string, ruta string") \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/finished")
        self.finished[name] = path

    def table(self, name: str, make: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """The table ``name``, made and written unless the run has it."""
        if name not in self.finished:
            rows = make()
            self._written(name, lambda path: write_parquet(rows, path, partition_by))
        return self.spark.read.parquet(self.finished[name])

    def model(self, name: str, kind: type[Model], fit: Callable[[], Model]) -> Model:
        """The model ``name``, fitted and saved unless the run has it."""
        saved = self.table(name, lambda: self.spark.createDataFrame([(fit().to_json(),)], "modelo string"))
        return kind.from_json(saved.first()["modelo"])

    def file(self, name: str, write: Callable[[str], object]) -> None:
        """Have ``write`` write something else to the path it is given, unless the run has it."""
        if name not in self.finished:
            self._written(name, write)

    def csv(self, name: str, table: DataFrame, order: list[str | Column]) -> DataFrame:
        """Write a small table as one CSV file under ``csv/`` in the given order; return it read back."""
        self.file(f"csv/{name}", lambda path: write_csv(table.coalesce(1).sortWithinPartitions(*order), path))
        return self.read_csv(name, table.schema)

    def read_csv(self, name: str, schema: StructType | None = None) -> DataFrame:
        """A CSV file of the run; raises ``FileNotFoundError`` if the run has not written it."""
        if f"csv/{name}" not in self.finished:
            raise FileNotFoundError(f"the run in {self.path} has no finished file {name}; run its export first")
        return read_csv(self.spark, self.finished[f"csv/{name}"], schema)


def open_run(spark: SparkSession, job: str, at: str | Run | None = None) -> Run:
    """The run at a folder, continued if it has one already; by default in a new folder."""
    return at if isinstance(at, Run) else Run(spark, at or new_run_dir(spark, job))
