"""Day-first date parsing for the semicolon feed files.

Both parsers validate the text shape with a regular expression first and
then let ``try_to_date`` reject impossible calendar dates (such as 30/02), so
no malformed value can raise under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# d/M/yyyy: day and month with one or two digits, four-digit year.
_SLASH_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"

# Purchase files: d/M/yyyy, d-M-yyyy or d.M.yyyy (one separator throughout),
# or ISO yyyy-M-d, optionally followed by one blank and an H:mm time.
_TIME = r"( ([01]?\d|2[0-3]):[0-5]\d)?"
_DAY_FIRST = r"^(\d{1,2})([/.-])(\d{1,2})\2(\d{4})" + _TIME + "$"
_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})" + _TIME + "$"


def day_first_date(col: Column) -> Column:
    """Parse ``d/M/yyyy`` text into a DATE; any other text gives NULL."""
    return F.when(col.rlike(_SLASH_DATE), F.try_to_date(col, "d/M/yyyy"))


def mixed_day_first_date(col: Column) -> Column:
    """Parse the purchase-file date formats into a DATE, keeping only the day.

    Accepted: ``d/M/yyyy``, ``d-M-yyyy``, ``d.M.yyyy`` and ``yyyy-M-d``, each
    optionally followed by `` H:mm``.  Other text, impossible dates and empty
    fields give NULL.
    """
    day_first = F.concat_ws(
        "-",
        F.regexp_extract(col, _DAY_FIRST, 4),
        F.regexp_extract(col, _DAY_FIRST, 3),
        F.regexp_extract(col, _DAY_FIRST, 1),
    )
    iso = F.concat_ws(
        "-",
        F.regexp_extract(col, _ISO, 1),
        F.regexp_extract(col, _ISO, 2),
        F.regexp_extract(col, _ISO, 3),
    )
    normalized = F.when(col.rlike(_DAY_FIRST), day_first).when(col.rlike(_ISO), iso)
    return F.try_to_date(normalized, "yyyy-M-d")
