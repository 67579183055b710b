"""Validate and send notifications, and persist each delivery outcome."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.text import format_template, format_nullable
from tapewatch.operators.rules import is_high_severity
from tapewatch.schemas import NOTIFICATION_SCHEMA
from tapewatch.sources.senders import HTTP_OK, Sender
from tapewatch.sources.tables import append_once

# Operator log messages, in Portuguese, for the three outcomes of a POST request.
_SENT_TEMPLATE = "Alerta {} enviado"
_REJECTED_TEMPLATE = "Falha {} em {}"
_NO_RESPONSE_TEMPLATE = "Falha ao enviar {}: {}"


def is_valid_notification() -> Column:
    """Check that all four notification fields are non-null, as the receiver requires."""
    return reduce(
        and_, [F.col(name).isNotNull() for name in NOTIFICATION_SCHEMA.fieldNames()]
    )


def _choose_by_status(sent: Column, rejected: Column, no_response: Column) -> Column:
    status = F.col("status_code")
    return (
        F.when(status == HTTP_OK, sent)
        .when(status.isNotNull(), rejected)
        .otherwise(no_response)
    )


def outcome() -> Column:
    """Map ``status_code`` to a delivery outcome. Only 200 is a success."""
    return _choose_by_status(
        F.lit("sent"), F.lit("http_failure"), F.lit("transport_failure")
    )


def action_text() -> Column:
    """Format the delivery outcome as an operator log message."""
    alert_id = F.col("alert_id")
    return _choose_by_status(
        format_template(_SENT_TEMPLATE, alert_id),
        format_template(_REJECTED_TEMPLATE, F.col("status_code"), alert_id),
        format_template(_NO_RESPONSE_TEMPLATE, alert_id, format_nullable("error_text")),
    )


def split_by_priority(
    notifications: DataFrame, part: str
) -> list[tuple[DataFrame, str]]:
    """Split notifications into ``HIGH`` and the rest, with part names that sort in that order."""
    return [
        (notifications.filter(is_high_severity()), f"{part}-1-urgent"),
        (notifications.filter(~is_high_severity()), f"{part}-2-routine"),
    ]


def deliver(
    notifications: DataFrame, sender: Sender, outcomes_table: str, part: str
) -> DataFrame:
    """Send the valid notifications, all urgent ones first, and return the stored outcomes.

    Failures are recorded as outcomes and are neither raised nor retried. A priority batch is never
    resent once its outcomes are stored. If a task is lost before that, its requests are repeated
    with the same ids.
    """
    outcome_columns = {"outcome": outcome(), "action_text": action_text()}
    stored = []
    for batch, part_name in split_by_priority(notifications, part):
        attempted = sender(batch.filter(is_valid_notification())).withColumns(
            outcome_columns
        )
        invalid = batch.filter(~is_valid_notification()).withColumn(
            "outcome", F.lit("invalid")
        )
        outcomes = attempted.unionByName(invalid, allowMissingColumns=True)
        stored.append(append_once(outcomes, outcomes_table, part_name))
    return stored[0].unionByName(stored[1])


def ledger_entries(outcomes: DataFrame, received_at: Column) -> DataFrame:
    """Return the accepted notifications in the ledger schema."""
    accepted = outcomes.filter(F.col("outcome") == "sent")
    return accepted.select(
        *NOTIFICATION_SCHEMA.fieldNames(), received_at.alias("received_at")
    )
