"""Ingestion: validate posted requests and publish the accepted ones."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    lit,
    split,
    when,
)

from eventpipe import record
from eventpipe.functions.jsontext import to_ascii_json
from eventpipe.functions.utc import utc_day
from eventpipe.operators.codec import encode_pins
from eventpipe.operators.validation import validate
from eventpipe.scratch import Workspace
from eventpipe.sources.tables import Table
from eventpipe.sources.topics import Topic

REJECTED_SCHEMA = record.REQUEST_SCHEMA | {"errors": "string"}


def ingest(requests: DataFrame, topic: Topic, rejected: Table) -> None:
    """Publish each valid request as one ASCII JSON message; quarantine the rest with their errors.

    The requests may far exceed executor capacity, so validation results go to shared storage.
    """
    with Workspace(requests.sparkSession, "ingest") as workspace:
        validated = workspace.store(judge(requests), "judged", split_by=["accepted"])
        route_requests(validated, publish=topic.publish, set_aside=rejected.append)


def judge(requests: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``errors``, and replace each accepted body with its message payload."""
    output_body = when(col("accepted"), to_ascii_json(record.POSTED_SCHEMA)).otherwise(
        col("body")
    )
    return (
        validate(requests, "body")
        .withColumn("body", output_body)
        .select("accepted", *REJECTED_SCHEMA)
    )


def route_requests(
    validated: DataFrame,
    publish: Callable[[DataFrame], None],
    set_aside: Callable[[DataFrame], None],
) -> None:
    """Quarantine rejected requests before publishing the rest, since publishing is irreversible."""
    set_aside(validated.filter("NOT accepted"))
    publish(validated.filter("accepted").select(col("body").alias("payload")))


def republish(raw_pins: DataFrame, topic: Topic) -> None:
    """Replay archived records unchanged, for example to backfill a new topic."""
    topic.publish(encode_pins(raw_pins))


def rejection_reasons(requests: DataFrame) -> DataFrame:
    """Return the count and share of each day's requests that had each validation error."""
    # Also count every request under the empty reason to get the daily total in the same pass.
    reasons = array_union(split("errors", ","), array(lit("")))
    counts = (
        validate(requests, "body")
        .withColumn("reason", explode(reasons))
        .groupBy(utc_day("received_at").alias("request_day"), "reason")
        .agg(
            count("*").alias("request_count"),
            F.min("request_id").alias("first_request_id"),
        )
    )
    daily_total = F.max("request_count").over(Window.partitionBy("request_day"))
    return (
        counts.withColumn("share", col("request_count") / daily_total)
        .filter(col("reason") != "")
        .select("request_day", "reason", "request_count", "share", "first_request_id")
    )
