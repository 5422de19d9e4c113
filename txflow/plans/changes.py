"""Named queries over the ledger table, its staging rows and its change topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txflow.operators import cdc
from txflow.sources import sinks
from txflow.sources.tables import read_table


def _ledger(spark, folder) -> DataFrame:
    return read_table(spark, folder, "ledger")


def _changes(spark, folder) -> DataFrame:
    return read_table(spark, folder, "ledger_changes")


def table_scan(spark: SparkSession, folder: str, splits: int = 8) -> DataFrame:
    """The relational transactions table read in parallel by id ranges."""
    return sinks.table_scan(spark, folder, "ledger", "id", splits).select("id", "account", "amount", "ts")


def cdc_parse(spark, folder):
    """Typed change events of the transactions table."""
    return cdc.cdc_parse(_changes(spark, folder))


def cdc_route(spark, folder, include=("public.transactions",), prefix: str = "corebank"):
    """Change records of listed tables with their destination topic."""
    return cdc.cdc_route(_changes(spark, folder), include, prefix)


def cdc_unwrap(spark, folder):
    """Create and update events flattened to the new row."""
    return cdc.cdc_unwrap(_changes(spark, folder))


def cdc_rewrite_deletes(spark, folder):
    """All events flattened, deletes kept as marked old rows."""
    return cdc.cdc_rewrite_deletes(_changes(spark, folder))


def cdc_tombstones(spark, folder, drop: bool = False):
    """Tombstones linked to the deletes they follow."""
    return cdc.cdc_tombstones(_changes(spark, folder), drop)


def cdc_snapshot(spark, folder):
    """The ledger's rows as snapshot read events."""
    return cdc.cdc_snapshot(_ledger(spark, folder))


def cdc_current_state(spark, folder, as_of=None):
    """The transactions table rebuilt from snapshot and changes."""
    return cdc.cdc_current_state(_ledger(spark, folder), _changes(spark, folder), as_of)


def cdc_diff(spark, folder):
    """Net events turning the ledger snapshot into the current table."""
    ledger = _ledger(spark, folder).select("id", "account", "amount", "ts")
    return cdc.cdc_diff(ledger, cdc.cdc_current_state(ledger, _changes(spark, folder)))


def cdc_audit(spark, folder):
    """Row history with old and new values and holding times."""
    return cdc.cdc_audit(_ledger(spark, folder), _changes(spark, folder))


def cdc_replay_copies(spark, folder):
    """Change records re-sent after a connector restart."""
    return cdc.cdc_replay_copies(_changes(spark, folder))


def limits_current_state(spark, folder):
    """The account limits table rebuilt from its change topic."""
    return cdc.limits_current_state(_changes(spark, folder))
