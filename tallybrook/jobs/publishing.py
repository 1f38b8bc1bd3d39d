"""Publish a table of numbers to a topic."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.jobs.loads import LoadReport
from tallybrook.operators.messages import PROTO, to_messages
from tallybrook.sources.tables import Table
from tallybrook.sources.topics import Topic

log = logging.getLogger(__name__)


def publish_numbers(
    numbers: DataFrame,
    topic: Topic,
    quarantine: Table,
    encoding: str = PROTO,
    published_at: Column | None = None,
    load_id: str | None = None,
) -> LoadReport:
    """Append one message per ``(send_id, publisher_id, number)`` row to a topic.

    Rows with a null number cannot be published and are written to ``quarantine``. Passing a
    ``load_id`` makes the call idempotent.
    """
    messages = to_messages(numbers, encoding, "send_id", published_at)
    report = LoadReport(
        topic.append(messages, load_id),
        quarantine.appender(numbers.schema).append(
            numbers.filter(F.col("number").isNull()), load_id
        ),
    )
    log.info("published to %s: %s", topic.path, report)
    return report
