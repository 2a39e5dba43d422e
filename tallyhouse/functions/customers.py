"""Expressions for customer names and ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a missing customer name or product description.
UNKNOWN = "unknown"

DERIVED_ID_PREFIX = "C-"
DERIVED_ID_DIGITS = 16


def derive_customer_id(name: Column) -> Column:
    """Hash the name into a deterministic id for a customer without an account."""
    return F.concat(
        F.lit(DERIVED_ID_PREFIX), F.substring(F.sha1(name), 1, DERIVED_ID_DIGITS)
    )


def is_derived_id(customer_id: Column) -> Column:
    """Check whether an id matches the format produced by ``derive_customer_id``."""
    return customer_id.rlike(rf"^{DERIVED_ID_PREFIX}[0-9a-f]{{{DERIVED_ID_DIGITS}}}\z")


def is_known_name(name: Column) -> Column:
    """Check whether a cleaned name is neither empty nor the ``UNKNOWN`` placeholder."""
    return ~name.isin(UNKNOWN, "")
