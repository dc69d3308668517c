"""DuckDB reference SQL for streaming all writes into an empty store."""

from phaseband.plans.grid.store_sql import LATEST_WRITES

WRITTEN_POINTS = LATEST_WRITES
