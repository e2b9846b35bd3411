"""The landed input tables, read with explicit schemas.

A landing folder holds one Parquet dataset per table, named
``<table>.parquet``.  Callers may also hand DataFrames of the same shape to
the jobs directly, for example micro-batches of a stream.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "account_declarants": _schema(
        ("response_id", L), ("service_account", S), ("fetched_at", TS), ("body", S)
    ),
    "declarant_contexts": _schema(
        ("response_id", L), ("service_account", S), ("declarant_id", S),
        ("fetched_at", TS), ("body", S),
    ),
    "export_rows": _schema(
        ("row_id", L), ("source_file", S), ("ord", L), ("loaded_at", TS),
        ("point_de_prelevement", S), ("index_ou_volume", S), ("date_de_mesure", S),
        ("date_de_fin", S), ("mesure", S),
    ),
    "declaration_rows": _schema(
        ("row_id", L), ("source_file", S), ("ord", L), ("loaded_at", TS),
        ("id_point_de_prelevement", S), ("date_debut", S), ("date_fin", S),
        ("volume_preleve_m3", S), ("volume_rejete_m3", S), ("usage", S),
    ),
    "station_responses": _schema(
        ("response_id", L), ("service_account", S), ("station_id", S),
        ("start_date", S), ("end_date", S), ("resolution", S), ("fetched_at", TS),
        ("status", I), ("body", S),
    ),
    "sensor_responses": _schema(
        ("response_id", L), ("service_account", S), ("stream_id", S),
        ("time_range", S), ("row_limit", I), ("fetched_at", TS), ("status", I),
        ("body", S),
    ),
    "platform_outages": _schema(
        ("outage_id", L), ("service_account", S), ("starts_at", TS), ("ends_at", TS)
    ),
    "sync_log": _schema(("entry_id", L), ("service_account", S), ("logged_at", TS), ("entry", S)),
}

# The sheet columns of each workbook layout, in sheet order.
EXPORT_COLUMNS = (
    "point_de_prelevement", "index_ou_volume", "date_de_mesure", "date_de_fin", "mesure",
)
DECLARATION_COLUMNS = (
    "id_point_de_prelevement", "date_debut", "date_fin", "volume_preleve_m3",
    "volume_rejete_m3", "usage",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; columns are cast to the expected types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Landing(Mapping):
    """Lazy mapping from table name to DataFrame.

    Tables come from ``folder`` unless given in ``overrides``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def with_tables(self, **frames: DataFrame) -> "Landing":
        """A copy in which some tables are replaced."""
        merged = {k: v for k, v in self._frames.items()}
        merged.update(frames)
        return Landing(self.spark, self.folder, merged)
