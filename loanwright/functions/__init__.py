"""Column-level helpers: names, type classes, NaN handling and hashing expressions."""

from loanwright.functions.columns import (
    ID_COLUMNS,
    col,
    is_floating,
    is_integral,
    is_numeric,
    long_format,
    non_numeric_columns,
    numeric_columns,
    present,
    require_columns,
    require_numeric,
    string_columns,
    type_class,
)
from loanwright.functions.hashing import md5_bucket, seeded_coin

__all__ = [
    "ID_COLUMNS",
    "col",
    "is_floating",
    "is_integral",
    "is_numeric",
    "long_format",
    "md5_bucket",
    "non_numeric_columns",
    "numeric_columns",
    "present",
    "require_columns",
    "require_numeric",
    "seeded_coin",
    "string_columns",
    "type_class",
]
