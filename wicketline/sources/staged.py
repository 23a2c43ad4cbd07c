"""Records of staged CSV files, in the warehouse's two CSV dialects.

Staged files arrive as whole texts (one row per uploaded file version), so records are
cut from the text with built-in string functions instead of a file reader. That keeps
each file's records together with its path and version and works the same in batch and
in a stream.

* **plain**: split at every comma, quotes are data, no field count enforced;
* **quoted**: fields optionally in double quotes, a backslash escapes the next character
  inside quotes, newlines inside quotes belong to the field, unquoted fields are trimmed.

In both, the first record is a header and is skipped, a leading byte-order mark and CR
before LF are ignored, and an unquoted empty field, ``NULL`` or ``null`` is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN = "plain"
QUOTED = "quoted"
NULL_TOKENS = ["", "NULL", "null"]

# One field of the quoted dialect: enclosed (with escapes, over any line ends) or plain. A quote
# opens only at the start of a field; elsewhere, or without a closing one, it is data.
# Possessive quantifiers keep the regex engine from backtracking over long fields.
_ANY_FIELD = r'(?:[ \t]*+"(?:[^"\\]++|\\[\s\S])*+"[ \t]*+(?=[,\n])|[^,\n]*+)'
_RECORD = rf'({_ANY_FIELD}(?:,{_ANY_FIELD})*+)\n'
# The same after its leading comma, in a record cut out of its file.
_FIELD = r',([ \t]*+"(?:[^"\\]++|\\[\s\S])*+"[ \t]*+(?=,|$)|[^,]*+)'
_QUOTED_FIELD = r'(?s)^[ \t]*"(.*)"[ \t]*$'


def normalized(content) -> Column:
    """Text without a leading byte-order mark and with CR-LF line ends turned into LF."""
    content = F.col(content) if isinstance(content, str) else content
    return F.replace(F.regexp_replace(content, "^\ufeff", ""), F.lit("\r\n"), F.lit("\n"))


def _null_token(x: Column) -> Column:
    return F.when(~x.isin(*NULL_TOKENS), x)


def plain_records(content) -> Column:
    """Lines of a plain-dialect file after the header; a final empty line is dropped."""
    text = normalized(content)
    lines = F.split(text, "\n")
    lines = F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))


def plain_fields(record) -> Column:
    """A plain-dialect record split at every comma, null tokens made null."""
    record = F.col(record) if isinstance(record, str) else record
    return F.transform(F.split(record, ","), _null_token)


def quoted_records(content) -> Column:
    """Raw records of a quoted-dialect file after the header (records may span lines)."""
    text = normalized(content)
    text = F.when(text.endswith("\n"), text).otherwise(F.concat(text, F.lit("\n")))
    records = F.regexp_extract_all(text, F.lit(_RECORD), 1)
    return F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0)))


def quoted_fields(record) -> Column:
    """Fields of one quoted-dialect record.

    A quoted field keeps its inner text with escapes resolved (``""`` is an empty string);
    an unquoted field is trimmed of spaces and null tokens become null.
    """
    record = F.col(record) if isinstance(record, str) else record
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)

    def one(x):
        inner = F.regexp_extract(x, _QUOTED_FIELD, 1)
        unescaped = F.regexp_replace(inner, r"(?s)\\(.)", "$1")
        trimmed = F.regexp_replace(x, r"^[ \t]+|[ \t]+$", "")
        return F.when(x.rlike(_QUOTED_FIELD), unescaped).otherwise(_null_token(trimmed))

    return F.transform(raw, one)


def records(staged: DataFrame, dialect: str, keep: list[str] = ("path", "modified_at")) -> DataFrame:
    """One row per record: ``keep`` columns, ``record_no`` (1-based after the header), ``fields``."""
    if dialect == PLAIN:
        recs, fields = plain_records("content"), plain_fields
    elif dialect == QUOTED:
        recs, fields = quoted_records("content"), quoted_fields
    else:
        raise ValueError(f"unknown dialect {dialect!r}")
    exploded = staged.select(*keep, F.posexplode(recs).alias("pos", "record"))
    return exploded.select(
        *keep, (F.col("pos") + 1).cast("int").alias("record_no"), fields(F.col("record")).alias("fields")
    )
