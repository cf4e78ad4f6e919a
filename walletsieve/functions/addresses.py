"""Address normalisation.

Addresses are ``0x`` plus 40 hexadecimal digits.  Inputs spell them in any case
and sometimes pad them with spaces or cut them short, so every comparison goes
through :func:`normalize`, and only values that pass :func:`is_valid` take part
in wallet matching.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An address after trimming and lower-casing: 0x followed by exactly 40 hex digits.
ADDRESS_PATTERN = r"^0x[0-9a-f]{40}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c) -> Column:
    """Trim surrounding spaces and lower-case; null stays null."""
    return F.lower(F.trim(_col(c)))


def is_valid(c) -> Column:
    """True when the normalised value is a well-formed address (null for null)."""
    return normalize(c).rlike(ADDRESS_PATTERN)


def clean(c) -> Column:
    """Normalised address, or null when missing or malformed."""
    n = normalize(c)
    return F.when(n.rlike(ADDRESS_PATTERN), n)
