"""Long-running ingestion job that processes requests as they arrive."""

from functools import partial

from pyspark.sql import DataFrame

from eventpipe.plans.ingest import judge, route_requests
from eventpipe.scratch import cached
from eventpipe.sources.tables import Batch, Table
from eventpipe.sources.topics import Topic
from eventpipe.streaming.runner import StreamRun


def ingest_stream(
    requests_df: DataFrame, topic: Topic, rejected_table: Table, run: StreamRun
) -> None:
    """Publish valid requests and store rejected ones. A restart processes only new requests."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(judge(batch_df)) as validated_df:
            route_requests(
                validated_df,
                publish=partial(topic.publish_batch, batch=batch),
                set_aside=partial(rejected_table.append_once, batch=batch),
            )

    run.for_each_batch(requests_df, process_batch)
