"""Sources: landed Parquet tables, CSV extract trees, the lookup file and catalog tables."""
from indicator_lake.sources.dimensions import bounded_broadcast
from indicator_lake.sources.tables import (
    area_population,
    landed_files,
    raw_observations,
    read_table,
    region_lookup,
    table_path,
)

__all__ = [
    "bounded_broadcast",
    "area_population",
    "landed_files",
    "raw_observations",
    "read_table",
    "region_lookup",
    "table_path",
]
