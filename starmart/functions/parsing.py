"""Column expressions for reading delimited census text.

All of these are built-in Spark expressions (regular expressions, casts,
higher-order functions), so they run inside whole-stage code generation on the
executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, ShortType, ByteType

# Charset names that Python and older tools accept but Spark's CSV reader
# rejects, mapped to the canonical names Spark understands.
CHARSET_ALIASES = {
    "latin1": "ISO-8859-1",
    "latin-1": "ISO-8859-1",
    "l1": "ISO-8859-1",
    "iso8859-1": "ISO-8859-1",
    "iso_8859_1": "ISO-8859-1",
    "iso-8859-1": "ISO-8859-1",
    "cp1252": "windows-1252",
    "utf8": "UTF-8",
    "utf-8": "UTF-8",
}

# An integer field: optional sign and decimal digits, surrounding spaces allowed.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"


def charset(name: str) -> str:
    """Canonical charset name for ``name`` (aliases such as ``latin1`` resolved)."""
    return CHARSET_ALIASES.get(name.lower(), name)


def decode_latin1(col: Column | str) -> Column:
    """Bytes of a Latin-1 line as text; every byte maps to one character."""
    return F.decode(F.col(col) if isinstance(col, str) else col, "ISO-8859-1")


def strict_integer(text: Column, data_type: DataType = IntegerType()) -> Column:
    """Text parsed as an integer, or NULL.

    Accepts an optional sign and digits with surrounding spaces, within the
    range of ``data_type``; anything else ('x', '1.5', 'NA', '-', overflow)
    gives NULL.  Unlike a plain cast it never truncates a decimal.
    """
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast(data_type))


def is_bad_integer(text: Column, data_type: DataType = IntegerType()) -> Column:
    """True when ``text`` is non-empty but not an integer of ``data_type``."""
    return text.isNotNull() & (text != "") & strict_integer(text, data_type).isNull()


def is_integral(data_type: DataType) -> bool:
    return isinstance(data_type, (IntegerType, LongType, ShortType, ByteType))


def split_fields(line: Column, sep: str = ";", quote: str = '"') -> Column:
    """Split a delimited line into its raw fields, honouring quoted fields.

    A field wrapped in ``quote`` may contain ``sep``; the quotes stay on the
    field here (see :func:`unquote`).  The line is prefixed with one separator
    so that every field, empty ones included, is matched as
    ``sep`` + field, which keeps the scan linear in the line length.
    """
    s, q = _re_escape(sep), _re_escape(quote)
    # Possessive, so that long fields neither recurse nor backtrack; a field with
    # text after its closing quote isn't a quoted one and is kept as written.
    pattern = f"{s}({q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}(?={s}|\\z)|[^{s}]*)"
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(pattern), 1)


def unquote(field: Column, quote: str = '"') -> Column:
    """A raw field without its surrounding quotes; doubled quotes inside become one."""
    quoted = field.startswith(quote) & field.endswith(quote) & (F.length(field) >= 2)
    body = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), quote + quote, quote)
    return F.when(quoted, body).otherwise(field)


def parse_fields(line: Column, sep: str = ";", quote: str = '"') -> Column:
    """Fields of a delimited line: quotes removed, empty fields as NULL."""
    return F.transform(
        split_fields(line, sep, quote), lambda x: F.nullif(unquote(x, quote), F.lit(""))
    )


def plain_split(line: Column, sep: str = ";") -> Column:
    """Fields of a header line split on every separator (no quoting)."""
    return F.split(line, _re_escape(sep), -1)


def _re_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
