"""End-to-end job that runs every stage, from request ingestion to the serving and speed tables."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from eventpipe.plans.serving import refresh
from eventpipe.sources.archives import JsonLinesArchive
from eventpipe.sources.tables import Table
from eventpipe.sources.topics import Topic
from eventpipe.streaming.archiving import archive_topic
from eventpipe.streaming.intake import ingest_stream
from eventpipe.streaming.runner import StreamRun
from eventpipe.streaming.speed import write_speed_table


def run_end_to_end(
    requests_df: DataFrame,
    *,
    rejected: Table,
    topic: Topic,
    archive: JsonLinesArchive,
    serving: Table,
    speed: Table,
    checkpoints: str,
) -> None:
    """Process all available requests through the topic into the serving and speed tables.

    The batch and speed layers run concurrently. Rerun with the same ``checkpoints`` to resume.
    """

    def run_batch_layer() -> None:
        archive_topic(topic, archive, StreamRun(f"{checkpoints}/archive"))
        refresh(archive, serving)

    def run_speed_layer() -> None:
        write_speed_table(topic, speed, StreamRun(f"{checkpoints}/speed"))

    ingest_stream(requests_df, topic, rejected, StreamRun(f"{checkpoints}/ingest"))
    with_session = inheritable_thread_target(requests_df.sparkSession)
    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(with_session(job)) for job in (run_batch_layer, run_speed_layer)
        ]:
            future.result()
