"""String normalization and parsing for labels, email addresses and order references."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Point-of-sale order reference format: "o_<fan_id>_<product_id>".
_ORDER_REFERENCE_PATTERN = r"\Ao_[0-9]{1,18}_[0-9]{1,18}\z"


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that non-ASCII letters never map to ASCII ones."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that non-ASCII letters never map to ASCII ones."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def email_address(email: Column) -> Column:
    """Normalize an email for matching. Values without ``@`` (blanks, placeholders) become null."""
    return F.when(email.contains("@"), ascii_lower(F.trim(email)))


def referenced_fan(order_reference: Column) -> Column:
    """Extract the fan ID from an order reference, or return null if the reference is malformed."""
    fan_id_str = F.substring_index(F.substring_index(order_reference, "_", 2), "_", -1)
    return F.when(
        order_reference.rlike(_ORDER_REFERENCE_PATTERN), fan_id_str.cast("long")
    )
