"""Declared schemas of the point-of-sale tables and their readers.

Tables are read with an explicit schema (never inferred), so a file with a drifted type fails
at read time instead of silently changing a query's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from platewise.sources.sinks import CSV_FORMAT

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
DT, TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Menu: one row per dish.
    "platos": _schema(("id_plato", L), ("nombre", S), ("categoria", S), ("precio", D),
                      ("costo", D)),
    # Ingredient catalogue with its base unit (kg, lt or unidad).
    "insumos": _schema(("id_insumo", L), ("nombre", S), ("unidad", S), ("costo_unitario", D)),
    # Bill of materials per portion, in recipe units (g, ml or unidad).
    "recetas_detalle": _schema(("id", L), ("plato_id", L), ("insumo_id", L), ("cantidad", D),
                               ("unidad", S)),
    # Line-level sales: one row per ticket line (dish or drink).
    "ventas": _schema(("id_venta", L), ("ticket_id", L), ("fecha", DT), ("dia_semana", S),
                      ("modalidad", S), ("item", S), ("cantidad", I), ("precio_unitario", D),
                      ("costo_unitario", D), ("promocion", I), ("monto_linea", D),
                      ("costo_linea", D), ("margen_ganancia", D), ("id_local", I),
                      ("registrado_en", TS)),
    # Weekly stock counts per branch and ingredient name.
    "inventario_diario": _schema(("id", L), ("fecha", DT), ("id_local", I), ("insumo", S),
                                 ("categoria", S), ("costo_unitario", D), ("stock_inicio", D),
                                 ("ingreso", D), ("consumo", D), ("stock_fin", D)),
    # Customers of the ticket system.
    "clientes": _schema(("id_cliente", L), ("nombre", S), ("edad", I), ("telefono", S),
                        ("tipo_cliente", S)),
    # Ticket headers of the ticket system.
    "tickets": _schema(("id_ticket", L), ("fecha", DT), ("id_cliente", L), ("id_local", I),
                       ("modalidad", S), ("total", D), ("ticket_promedio", D)),
    # Ticket lines of the ticket system.
    "detalle_ticket": _schema(("id_detalle", L), ("id_ticket", L), ("id_plato", L),
                              ("cantidad", I), ("subtotal", D), ("extra", S)),
}

# First column of each table: its declared key.
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_optional(spark: SparkSession, path: str, schema: T.StructType | None = None
                  ) -> DataFrame | None:
    """Read a Parquet path, or return None when it does not exist."""
    from pyspark.errors import AnalysisException

    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV written by ``write_csv``; without a schema, every column of the header as text."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    # Without another sign for null, Spark would read quoted empty text as null too.
    return reader.options(**CSV_FORMAT).option("multiLine", True).option("nullValue", "\x00\x00").csv(path)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).ventas``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "base_dir"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
