"""SHA-256 digests, used in place of long values that are only compared for equality."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, unhex


def digest(value: Column | str) -> Column:
    """Return the 32-byte digest of a binary value or UTF-8 string, or null for null input."""
    return unhex(sha2(value, 256))


def row_digest(columns: Iterable[str]) -> Column:
    """Hash several string or integer columns into one digest with null-safe equality.

    Each value is length-prefixed, so its content cannot be mistaken for a column delimiter.
    """
    cast_exprs = (f"string(`{name}`)" for name in columns)
    parts = ", ".join(
        f"string(ifnull(octet_length({expr}), -1)), {expr}" for expr in cast_exprs
    )
    return digest(F.expr(f"concat_ws(':', {parts})"))
