"""Stored tables in Spark's session catalog, with comments and properties.

Jobs write plain folders. Registering them lets analysts query the tables by name and see what a
table holds, which key it has and which quality rules its rows have passed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from contrail.operators.quality import BRONZE_RULES, SILVER_RULES
from contrail.sources.tables import Catalog


@dataclass(frozen=True)
class Description:
    """What a table holds, the columns that tell its rows apart and the rules that they pass."""

    comment: str
    key: tuple[str, ...] = ()
    rules: dict[str, str] = field(default_factory=dict)

    def properties(self, name: str) -> dict[str, str]:
        """Table properties; ``rule.<name>`` holds the condition of each quality rule."""
        found = {"layer": name.split(".", 1)[0]}
        if self.key:
            found["key"] = ",".join(self.key)
        return found | {f"rule.{rule}": condition for rule, condition in self.rules.items()}


DESCRIPTIONS: dict[str, Description] = {
    "bronze.raw_states": Description("Aircraft states as the feed reports them, one row per state of every landed snapshot"),
    "bronze.rejected_snapshots": Description("Landed snapshot files whose payload could not be parsed", ("file_name",)),
    "bronze.dlt_bronze_states": Description("Raw states that pass the bronze rules, with their event time", (), BRONZE_RULES),
    "silver.clean_states": Description("One typed report per aircraft and position time, within valid ranges", ("icao24", "time_position"), SILVER_RULES),
    "gold.current_flights": Description("The newest report of every aircraft", ("icao24",)),
    "gold.last_seen": Description("The newest position and ingest time of every aircraft", ("icao24",)),
    "gold.airport_congestion": Description("Reports, average altitude and greatest speed per airport box and minute", ("window", "airport")),
    "gold.anomaly_feed": Description("Reports beyond the altitude, speed or climb thresholds"),
    "ml_features.flight_features": Description("Speed, altitude and climb features per aircraft and five minutes", ("icao24", "feature_ts")),
    "governance.dq_results": Description("Published quality results of pipeline updates"),
    "system.event_log": Description("Events of pipeline updates with the counts of their quality rules", ("id",)),
}


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, database: str, table: str, location: str, description: Description, properties: dict[str, str]) -> None:
    """Create or update one external table over the folder ``location``; its data stays as it is."""
    name = f"`{database}`.`{table}`"
    if not spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {_text(location)}")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_text(location)}")
    spark.sql(f"COMMENT ON TABLE {name} IS {_text(description.comment)}")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({', '.join(f'{_text(k)} = {_text(v)}' for k, v in properties.items())})")
    if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{table}")):
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(f"{database}.{table}")


def register_tables(catalog: Catalog, prefix: str = "", descriptions: dict[str, Description] = DESCRIPTIONS) -> list[str]:
    """Register every stored table of ``descriptions`` and return their names as Spark knows them.

    Each layer is a database named ``<prefix><layer>``. Registering again changes nothing but
    brings new partitions in.
    """
    spark, names = catalog.spark, []
    for name, description in descriptions.items():
        if catalog.exists(name):
            layer, table = name.split(".", 1)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}` LOCATION {_text(f'{catalog.root}/{layer}')}")
            register_table(spark, f"{prefix}{layer}", table, catalog.location(name), description, description.properties(name))
            names.append(f"{prefix}{layer}.{table}")
    return names
