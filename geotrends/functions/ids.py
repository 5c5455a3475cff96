"""Status ids: 64-bit integers stored as decimal strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is an optional ASCII sign followed by ASCII digits only. \A and \z anchor the
# whole string: Java's $ would also accept a trailing newline.
ID_PATTERN = r"\A[+-]?[0-9]+\z"


def format_id(id_col: Column) -> Column:
    """Plain decimal form of a bigint id, exact above 2^53 (no trip through a double)."""
    return id_col.cast("string")


def parse_id(text: Column) -> Column:
    """Strict parse of a stored docid to bigint; null when it is not a valid id.

    Rejects padding, fractions, hexadecimal, full-width digits, the empty string and
    values outside the signed 64-bit range (``try_cast`` returns null on overflow).
    """
    return F.when(text.rlike(ID_PATTERN), text.try_cast("long"))
