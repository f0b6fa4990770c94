"""Parse the feed format: UTF-8 text with a header line followed by lines of pipe-delimited fields.

A field that starts with a double quote is quoted. It may contain pipes and line breaks, and quotes inside it are
escaped by doubling. All other quotes, backslashes and spaces are literal. Blank lines after the header are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers never backtrack, so these patterns do not overflow the stack on long input.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'(?<![^|\n])"{_QUOTED_CONTENT}"'
_LITERAL_QUOTE = r'(?<=[^|\n])"'

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
_ESCAPE = "\N{ESCAPE}"


def _replace(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def decode(content: Column) -> Column:
    """Decode UTF-8 bytes, dropping invalid bytes and normalizing CRLF to LF.

    Spark can only convert invalid bytes to replacement characters. Replacement characters already in the file
    are escaped first, so that only those introduced by Spark are removed.
    """
    text = content.cast("string")
    escaped = _replace(text, (_ESCAPE, _ESCAPE + "e"), (_REPLACEMENT, _ESCAPE + "r"))
    cleaned = _replace(
        F.make_valid_utf8(escaped),
        (_REPLACEMENT, ""),
        (_ESCAPE + "r", _REPLACEMENT),
        (_ESCAPE + "e", _ESCAPE),
    )
    return _replace(
        F.when(F.is_valid_utf8(text), text).otherwise(cleaned), ("\r\n", "\n")
    )


def split_lines(text: Column) -> Column:
    """Split text on unquoted line breaks. An unclosed quote is treated as a literal character."""
    return F.regexp_extract_all(
        text, F.lit(rf'((?:[^"\n]++|{_QUOTED_FIELD}|")*+)(?:\n|\z)'), 1
    )


def filter_record_lines(lines: Column) -> Column:
    """Drop the header and blank lines, keeping only record lines."""
    return F.filter(lines, lambda line, index: (index > 0) & (line != ""))


def first_line(text: Column) -> Column:
    """Return the text up to and including the first unquoted line break, or '' if there is none."""
    return F.regexp_extract(
        text, rf'^(?:[^"\n]++|{_QUOTED_FIELD}|{_LITERAL_QUOTE})*+\n', 0
    )


def ends_in_quotes(text: Column) -> Column:
    """Return whether the text ends inside a quoted field."""
    return ~text.rlike(rf'^(?:[^"]++|{_QUOTED_FIELD}|{_LITERAL_QUOTE})*+\z')


def split_fields(line: Column) -> Column:
    """Split a line into field values, unquoting any quoted fields."""

    def unquote(field: Column) -> Column:
        unquoted = _replace(
            F.regexp_replace(field, rf'^"({_QUOTED_CONTENT})"', "$1"), ('""', '"')
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit("|"), line), F.lit(rf"\|((?:{_QUOTED_FIELD})?[^|]*+)"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, r"\|")
    )
