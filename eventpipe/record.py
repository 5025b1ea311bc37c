"""Schemas for the pin record (the metadata of an image or video post) at each pipeline stage."""

from collections.abc import Mapping

# Maps column names to Spark SQL types, in column order.
Schema = Mapping[str, str]

# Required fields of a client request. Published messages contain these fields in this order.
POSTED_SCHEMA = {
    "category": "string",
    "index": "bigint",
    "unique_id": "string",
    "title": "string",
    "description": "string",
    "follower_count": "string",
    "tag_list": "string",
    "is_image_or_video": "string",
    "image_src": "string",
    "downloaded": "bigint",
    "save_location": "string",
}

# Fields parsed from a message or an archived event. All are nullable.
WIRE_SCHEMA = {
    "index": "int",
    "unique_id": "string",
    "title": "string",
    "description": "string",
    "follower_count": "string",
    "tag_list": "string",
    "poster_name": "string",
    "is_image_or_video": "string",
    "image_src": "string",
    "downloaded": "int",
    "save_location": "string",
    "category": "string",
}

# A record after cleaning.
CLEAN_SCHEMA = {
    "ind": "int",
    "unique_id": "string",
    "title": "string",
    "description": "string",
    "follower_count": "int",
    "tag_list": "string",
    "is_image_or_video": "string",
    "image_src": "string",
    "downloaded": "int",
    "save_location": "string",
    "category": "string",
}

# A row of the serving table or the speed table.
STORED_SCHEMA = CLEAN_SCHEMA | {"ind": "bigint"}

# A request whose body has not been validated yet.
REQUEST_SCHEMA = {"request_id": "bigint", "received_at": "timestamp", "body": "string"}

# The columns that identify a topic message, and the full message.
MESSAGE_ID_SCHEMA = {"msg_partition": "int", "msg_offset": "bigint"}
MESSAGE_SCHEMA = MESSAGE_ID_SCHEMA | {"msg_time": "timestamp", "msg_value": "binary"}

# An object in an archive that stores one object per event.
OBJECT_SCHEMA = {"object_key": "string", "stored_at": "timestamp", "body": "string"}

# An archived event parsed into columns but not cleaned.
RAW_SCHEMA = (
    {"event_no": "bigint", "archived_at": "timestamp"}
    | POSTED_SCHEMA
    | {"poster_name": "string"}
)

TEXT_FIELDS = [name for name, data_type in WIRE_SCHEMA.items() if data_type == "string"]
INTEGER_FIELDS = [name for name in WIRE_SCHEMA if name not in TEXT_FIELDS]

# Free-text fields that describe a pin's content.
DESCRIPTIVE_FIELDS = ["title", "description", "tag_list"]

# Placeholder strings that the collector sends when it fails to fetch a value, by field.
PLACEHOLDERS = {
    "follower_count": "User Info Error",
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "image_src": "Image src error.",
}

# The prefix that the collector adds to the folder path in save_location.
LOCATION_PREFIX = "Local save in "

# Fields that are stored under another name; INDEX is a reserved word in the serving database.
_STORED_NAMES = {"index": "ind"}


def get_stored_name(field: str) -> str:
    """Return the stored column name for a posted field."""
    return _STORED_NAMES.get(field, field)


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers and parsers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
