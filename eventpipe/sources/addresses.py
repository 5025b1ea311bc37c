"""Open topics, tables and archives by address.

Topics     ``kafka://HOST:PORT[,HOST:PORT]/NAME``, or a folder
Tables     ``jdbc:URL#TABLE``, ``cassandra://HOST[:PORT]/KEYSPACE/TABLE``, or a folder
Archives   ``objects:FOLDER`` for one object per event, ``packed:FOLDER`` for a compacted archive,
           or a folder of JSON Lines

A folder is any path or URI that Spark can access, such as ``s3a://BUCKET/pins``. Kafka, JDBC and
Cassandra addresses may end in ``?OPTION=VALUE&...``, which is passed to the connector.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from eventpipe.record import Schema
from eventpipe.sources.archives import (
    Archive,
    JsonLinesArchive,
    ObjectArchive,
    ObjectFiles,
    PackedObjects,
)
from eventpipe.sources.jdbc import JdbcTable
from eventpipe.sources.tables import CassandraTable, FolderTable, Table
from eventpipe.sources.topics import FolderTopic, KafkaTopic, Topic

_OBJECT_ARCHIVES = {"objects": ObjectFiles, "packed": PackedObjects}
# The JVM does not auto-discover the driver class when its jar is added with --packages.
_POSTGRESQL_OPTIONS = {"driver": "org.postgresql.Driver"}


def open_topic(spark: SparkSession, address: str) -> Topic:
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address)
    parts = urlsplit(address)
    topic_name = parts.path.strip("/")
    if not parts.netloc or not topic_name:
        raise ValueError("A Kafka topic is addressed as kafka://HOST:PORT/NAME.")
    return KafkaTopic(spark, parts.netloc, topic_name, dict(parse_qsl(parts.query)))


def open_table(spark: SparkSession, address: str, schema: Schema) -> Table:
    if address.startswith("jdbc:"):
        return _open_jdbc_table(spark, address, schema)
    if address.startswith("cassandra://"):
        return _open_cassandra_table(spark, address, schema)
    return FolderTable(spark, address, schema)


def open_archive(spark: SparkSession, address: str) -> Archive:
    if address.partition(":")[0] in _OBJECT_ARCHIVES and ":" in address:
        return open_objects(spark, address)
    return JsonLinesArchive(spark, address)


def open_objects(spark: SparkSession, address: str) -> ObjectArchive:
    """Open an archive that provides each event's object key and storage timestamp."""
    layout, _, path = address.partition(":")
    if layout not in _OBJECT_ARCHIVES or not path:
        raise ValueError(
            "This job needs an archive addressed as objects:FOLDER or packed:FOLDER."
        )
    return _OBJECT_ARCHIVES[layout](spark, path)


def open_packed(spark: SparkSession, address: str) -> PackedObjects:
    """Open a compacted archive, which supports appending and deleting objects."""
    layout, _, path = address.partition(":")
    if layout != "packed" or not path:
        raise ValueError("This job needs an archive addressed as packed:FOLDER.")
    return PackedObjects(spark, path)


def _open_jdbc_table(spark: SparkSession, address: str, schema: Schema) -> JdbcTable:
    url, _, fragment = address.rpartition("#")
    table_name, _, query = fragment.partition("?")
    if not url or not table_name:
        raise ValueError("A relational table is addressed as jdbc:URL#TABLE.")
    defaults = _POSTGRESQL_OPTIONS if url.startswith("jdbc:postgresql:") else {}
    return JdbcTable(spark, url, table_name, schema, defaults | dict(parse_qsl(query)))


def _open_cassandra_table(
    spark: SparkSession, address: str, schema: Schema
) -> CassandraTable:
    parts = urlsplit(address)
    keyspace, _, table_name = parts.path.strip("/").partition("/")
    if not parts.hostname or not table_name:
        raise ValueError(
            "A Cassandra table is addressed as cassandra://HOST/KEYSPACE/TABLE."
        )
    options = {"spark.cassandra.connection.host": parts.hostname}
    if parts.port:
        options["spark.cassandra.connection.port"] = str(parts.port)
    return CassandraTable(
        spark, keyspace, table_name, schema, options | dict(parse_qsl(parts.query))
    )
