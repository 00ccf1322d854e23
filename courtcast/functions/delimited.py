"""CSV parsing for when the schema is not known in advance, so ``from_csv`` cannot be used."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field. Commas within double quotes are part of the field.
_FIELD_PATTERN = r'\G,((?:"(?:[^"]++|"")*+"?+)?+[^,]*+)'


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(text, r"\r?\n|\r\z")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and unquote them."""

    def unquote(field: Column) -> Column:
        unquoted = F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
        return F.when(F.startswith(field, F.lit('"')), unquoted).otherwise(field)

    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    has_quotes = F.contains(line, F.lit('"'))
    return F.when(has_quotes, F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )
