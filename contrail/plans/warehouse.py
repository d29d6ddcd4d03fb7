"""Layer jobs: raw rows to the typed layer, the typed layer to Gold, catalog and views.

Gold holds eight tables: four dimensions written unpartitioned, and the fact,
the ML dataset and the two marts partitioned by Year and Month.  They are built
from the dated flights; flights without a date can have no date key and are set
aside in a table of their own.  Every check runs before the first of the eight is
written, and a failed check raises, so a failed run is never reported as a success.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import star, training, views
from contrail.operators.joins import materialize
from contrail.sources.bronze import write_partitioned

C = F.col

DIMENSIONS = ["dim_date", "dim_airline", "dim_airport", "dim_route"]
FLIGHT_TABLES = ["fact_flights", "ml_dataset"]  # a row per flight
PARTITIONED = [*FLIGHT_TABLES, "delay_mart", "reliability_mart"]
PERIOD = ["Year", "Month"]
GOLD_TABLES = DIMENSIONS + PARTITIONED
QUARANTINE = "quarantined_flights"
DIMENSION_KEYS = {"dim_date": ["DateKey"], "dim_airline": ["AirlineKey"], "dim_airport": ["AirportKey"],
                  "dim_route": ["Route", "StatePair"]}


def build_gold(flights: DataFrame) -> dict[str, DataFrame]:
    """Lazy plans of the eight Gold tables; dimensions are materialised once for reuse.

    The tables with a row per flight come clustered by month.  The flights are shuffled for
    that before their features and keys are derived, which take several times the space.
    """
    base = star.gold_base(flights.hint("rebalance", *PERIOD))
    cube = star.flight_cube(flights)
    dims = {"dim_date": star.dim_date(flights), **star.dimensions_from_cube(cube)}
    dims = {k: materialize(v) for k, v in dims.items()}
    return {
        **dims,
        "fact_flights": star.fact_flights(base),
        "ml_dataset": training.ml_dataset(flights, base),
        "delay_mart": star.delay_mart(flights, dims["dim_airline"]),
        "reliability_mart": star.reliability_mart(flights, dims["dim_airline"], dims["dim_airport"],
                                                  dims["dim_route"], cube=cube),
    }


def check_gold(flights: DataFrame, tables: dict[str, DataFrame]) -> None:
    """Fact rows and keys against the input, and unique dimension keys; raises on failure.

    The fact rows are the same wherever they lie, so the check derives them without a shuffle.
    """
    star.check_fact(flights, star.fact_flights(star.gold_base(flights))).collect()
    for name, keys in DIMENSION_KEYS.items():
        star.assert_unique(tables[name], keys, name)


def write_gold(tables: dict[str, DataFrame], base: str, mode: str = "overwrite") -> None:
    """Write each table to base/NAME: dimensions unpartitioned, the rest by Year and Month."""
    for name in GOLD_TABLES:
        path = f"{base.rstrip('/')}/{name}"
        if name in DIMENSIONS:
            tables[name].write.mode(mode).parquet(path)
        else:
            write_partitioned(tables[name], path, PERIOD, mode, clustered=name in FLIGHT_TABLES)


def silver_to_gold(spark: SparkSession, flights: DataFrame, out_dir: str) -> DataFrame:
    """Set undated flights aside, then build, check and write the eight Gold tables; returns (table_name, row_count)."""
    base = out_dir.rstrip("/")
    dated = C("FlightDate").isNotNull()
    flights.where(~dated).write.mode("overwrite").parquet(f"{base}/{QUARANTINE}")
    tables = build_gold(flights.where(dated))
    check_gold(flights.where(dated), tables)
    write_gold(tables, base)
    counts = [(name, spark.read.parquet(f"{base}/{name}").count()) for name in [*GOLD_TABLES, QUARANTINE]]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def register_gold(spark: SparkSession, base: str, database: str = "gold") -> DataFrame:
    """Register each Gold folder as a catalog table and discover its Year/Month partitions.

    The tables are external (their data stays in BASE); the database's own
    folder is placed beside them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{base.rstrip('/')}/_catalog/{database}.db'")
    for name in GOLD_TABLES:
        path = f"{base.rstrip('/')}/{name}"
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        schema = spark.read.parquet(path).schema
        if name in DIMENSIONS:
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=schema)
        else:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE {database}.{name} ({cols}) USING parquet "
                      f"PARTITIONED BY (Year, Month) LOCATION '{path}'")
            spark.catalog.recoverPartitions(f"{database}.{name}")
    rows = [(name, spark.table(f"{database}.{name}").count()) for name in GOLD_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


VIEW_NAMES = ["airline_kpi_summary", "top20_routes_per_airline_year", "bottom20_routes_per_airline_year",
              "monthly_airline_status_trend", "dim_year", "dim_airline_slicer", "airport_performance_summary",
              "airline_reliability_status", "airline_year_route_reliability", "dim_flight_status"]


def reporting_views(spark: SparkSession, flights: DataFrame) -> dict[str, DataFrame]:
    cube = star.flight_cube(flights)
    dims = star.dimensions_from_cube(cube)
    airlines = materialize(dims["dim_airline"])
    airports = materialize(dims["dim_airport"])
    routes = materialize(dims["dim_route"])
    mart = star.reliability_mart(flights, airlines, airports, routes, cube=cube)
    return {
        "airline_kpi_summary": views.airline_kpi_summary(flights, airlines),
        "top20_routes_per_airline_year": views.top_routes_per_airline_year(flights, airlines, routes),
        "bottom20_routes_per_airline_year": views.bottom_routes_per_airline_year(flights, airlines, routes),
        "monthly_airline_status_trend": views.monthly_airline_status_trend(flights, airlines),
        "dim_year": views.dim_year(flights),
        "dim_airline_slicer": views.dim_airline_slicer(flights, airlines),
        "airport_performance_summary": views.airport_performance_summary(mart),
        "airline_reliability_status": views.airline_reliability_status(flights, airlines),
        "airline_year_route_reliability": views.airline_year_route_reliability(flights),
        "dim_flight_status": views.dim_flight_status(spark),
    }


def publish_views(spark: SparkSession, flights: DataFrame, out_dir: str) -> DataFrame:
    """Store the ten reports in OUT_DIR and register a catalog view over each; one row count per view.

    The views belong to the catalog, not to this session: others can query them by name, and
    they read the stored reports instead of computing them from the flights each time.
    A view is replaced only once its new report is complete.
    """
    for name, report in reporting_views(spark, flights).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        report.write.parquet(path)
        spark.catalog.dropTempView(name)  # a temporary view would hide the lasting one
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    rows = [(name, spark.table(name).count()) for name in VIEW_NAMES]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")
