"""Parse single-line CSV records according to RFC 4180.

Spark's CSV reader silently repairs stray quotes and pads short lines. Ingestion must distinguish these malformed
lines from valid ones, so it splits records with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

# Possessive quantifiers never backtrack, so matching takes linear time and constant stack depth for any line length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_AND_COMMA = rf'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?+,'


def split_record(line: Column) -> Column:
    """Split a CSV line into fields, leaving embedded quotes escaped. Return null if the record is invalid."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CONTENT_AND_COMMA), 1)
    return when(~line.contains('"'), split(line, ",")).when(line.rlike(_RECORD), fields)


def unescape(content: Column) -> Column:
    """Unescape doubled quotes in a field returned by `split_record`."""
    return replace(content, lit('""'), lit('"'))
