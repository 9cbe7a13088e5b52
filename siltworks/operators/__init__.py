"""Table-level building blocks of the refinery."""

from siltworks.operators.bronze import add_ingest_metadata, adopt_bronze, ingest_lines
from siltworks.operators.catalog import create_table_as_select, register_table, use_database
from siltworks.operators.records import ACTIVITY, MOVIES, RecordSpec, label_side, split_clean_quarantine
from siltworks.operators.repair import (
    AmbiguousDimension,
    assert_unique_users,
    latest_snapshot,
    repair_rows,
    unrepairable_rows,
)
from siltworks.operators.status import StatusConflict, merge_status
from siltworks.operators.tables import (
    SchemaMismatch,
    append_checked,
    check_schema,
    create_table,
    overwrite_partitions,
    overwrite_table,
    stage,
)

__all__ = [
    "ACTIVITY",
    "MOVIES",
    "AmbiguousDimension",
    "RecordSpec",
    "SchemaMismatch",
    "StatusConflict",
    "add_ingest_metadata",
    "adopt_bronze",
    "append_checked",
    "assert_unique_users",
    "check_schema",
    "create_table",
    "create_table_as_select",
    "ingest_lines",
    "label_side",
    "latest_snapshot",
    "merge_status",
    "overwrite_partitions",
    "overwrite_table",
    "register_table",
    "repair_rows",
    "split_clean_quarantine",
    "stage",
    "unrepairable_rows",
    "use_database",
]
