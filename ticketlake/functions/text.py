"""Text normalisation. Trimming removes spaces only; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, regexp_replace, trim, upper


def fold(text: Column | str) -> Column:
    """Trim and uppercase text to normalise categories and names for comparison."""
    return upper(trim(text))


def concat_names(*parts: Column | str) -> Column:
    """Trim the non-null parts and join them with spaces. Return an empty string if all are null."""
    return concat_ws(" ", *(trim(part) for part in parts))


def plate_core(plate: Column | str) -> Column:
    """Normalise a license plate to uppercase ASCII letters and digits, removing all other characters."""
    return upper(regexp_replace(plate, "[^A-Za-z0-9]", ""))


def shape(text: Column | str) -> Column:
    """Return a value's format mask, replacing each ASCII letter with ``a`` and each digit with ``9``."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]", "a"), "[0-9]", "9")


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
