"""Blank checks, trimming and hashing for string columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when

# The 29 characters treated as leading or trailing whitespace, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set for use in a regex character class, where listing every character is slow to match.
WHITE_SPACE_CLASS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
HASH_SEPARATOR = "\x1f"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_not_blank(column: str) -> Column:
    """Return true unless the value is null, empty or only spaces. The result is never null."""
    return F.expr(f"{quoted(column)} IS NOT NULL AND trim({quoted(column)}) <> ''")


def null_if_blank(column: str) -> Column:
    """Replace blank values with null, leaving other values unchanged."""
    return when(is_not_blank(column), col(column))


def strip(column: str) -> Column:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return F.expr(_strip_sql(column))


def null_if_empty(column: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(column, lit(""))


def empty_if_null(column: Column | str) -> Column:
    """Replace nulls with an empty string."""
    return coalesce(column, lit(""))


def first_non_empty(columns: Iterable[str]) -> Column:
    """Return the first value that is neither null nor empty."""
    coalesce_args = ", ".join(f"nullif({quoted(column)}, '')" for column in columns)
    return F.expr(f"coalesce({coalesce_args})")


def text_hash(columns: Iterable[str]) -> Column:
    """Compute the SHA-256 hash of the untrimmed values, treating null as an empty string."""
    return _concat_and_hash(map(quoted, columns))


def record_hash(columns: Iterable[str]) -> Column:
    """Compute a record's content hash from its trimmed values, treating null and blank as equal."""
    return _concat_and_hash(map(_strip_sql, columns))


def _strip_sql(column: str) -> str:
    """Build the SQL to trim a column, skipping the slow btrim if both ends are printable ASCII."""
    col_sql = quoted(column)
    last_byte = f"substring(binary({col_sql}), -1)"
    is_trimmed = f"{col_sql} >= '!' AND {col_sql} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"if({is_trimmed}, {col_sql}, btrim({col_sql}, '{WHITE_SPACE}'))"


def _concat_and_hash(sql_exprs: Iterable[str]) -> Column:
    concat_args = ", ".join(f"coalesce({expr}, '')" for expr in sql_exprs)
    return F.expr(f"sha2(concat_ws('{HASH_SEPARATOR}', {concat_args}), 256)")
