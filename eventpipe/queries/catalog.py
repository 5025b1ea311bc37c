"""Registry of named queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventpipe.introspection import get_public_functions
from eventpipe.queries import (
    archiving,
    batch_layer,
    both_layers,
    cleaning,
    discovery,
    follower_reports,
    ingestion,
    live_features,
    messages,
    quality_reports,
    repost_reports,
    speed_layer,
    volume_reports,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    messages,
    archiving,
    cleaning,
    batch_layer,
    speed_layer,
    live_features,
    both_layers,
    quality_reports,
    repost_reports,
    volume_reports,
    follower_reports,
    discovery,
)


def get_named_queries() -> dict[str, Query]:
    """Return the query modules' public functions keyed by name, in pipeline order."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in get_public_functions(module).items()
    }
