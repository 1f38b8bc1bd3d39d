"""Load records into tables with a declared schema."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallybrook.sources.schemas import first_missing_field, is_incomplete, parse_schema
from tallybrook.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Accepted and rejected row counts; ``None`` if an earlier attempt already wrote those rows."""

    accepted: int | None
    refused: int | None


def load_records(
    records: DataFrame,
    schema_spec: str,
    table: Table,
    quarantine: Table,
    load_id: str | None = None,
) -> LoadReport:
    """Append the declared columns of ``records`` to a table, creating it if it does not exist.

    Records with a null in a required field are written to ``quarantine`` instead, along with the
    field name. An existing table keeps its partitioning and file format. Passing a ``load_id``
    makes the load idempotent, even when it is retried after a crash.
    """
    schema = parse_schema(schema_spec)
    checked = records.select(
        *schema.names, first_missing_field(schema).alias("missing_field")
    )
    is_complete = ~is_incomplete(schema)
    report = LoadReport(
        table.appender(schema).append(checked.filter(is_complete), load_id),
        quarantine.appender(checked.schema).append(
            checked.filter(~is_complete), load_id
        ),
    )
    log.info("loaded %s: %s", table.name, report)
    return report
