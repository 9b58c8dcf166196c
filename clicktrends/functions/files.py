"""Column functions over object paths and file names.

The click logs carry no trustworthy time inside the records for bucketing:
a file's event time is the stamp in its name, ``...-yyyy-MM-dd-HH-mm-ss.json``.
Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six-part stamp in a file name; the seconds must be present but are not
# checked and are dropped, so times are cut to the minute.
STAMP_PATTERN = r"\d{4}-\d{2}-\d{2}-\d{2}-\d{2}(?=-\d{2})"

# Scheme and bucket or host of a URI.
SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

# Layout of the minute label the clean table used to store as text.
MINUTE_LABEL_FORMAT = "yyyy-MM-dd HH:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name_of(path: Column | str) -> Column:
    """Last '/' segment of a path, exactly as stored."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path: Column | str) -> Column:
    """The whole path above the file: the folder's identity, also across months."""
    c = _col(path)
    # Cut by length: this runs on every line of some jobs, where a pattern would cost as much as parsing.
    return F.substring(c, F.lit(1), F.char_length(c) - F.char_length(file_name_of(c)) - 1)


def source_dir_of(path: Column | str) -> Column:
    """The two folders above the file, e.g. '20/10' for '.../20/10/x.json'.

    This is the leaf folder of the landing layout (day/hour).
    """
    return F.regexp_extract(_col(path), r"([^/]+/[^/]+)/[^/]*$", 1)


def decoded_path(uri: Column | str) -> Column:
    """Undo the percent-encoding Spark applies to ``_metadata.file_path``.

    Spark encodes '%', spaces and other reserved characters but leaves '+'
    alone, so '+' is protected before decoding (a plain URL decode would turn
    it into a space).
    """
    return F.try_url_decode(F.replace(_col(uri), F.lit("+"), F.lit("%2B")))


def _ntz(y: Column, mo: Column, d: Column, h: Column, mi: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(y, mo, d, h, mi, zero)


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def file_time(file_name: Column | str) -> Column:
    """Event time of a file from its name, cut to the minute (TIMESTAMP_NTZ).

    Takes the first full 'yyyy-MM-dd-HH-mm-ss' in the name, of any year and
    month. The seconds are required but not checked. Returns NULL when there is
    no stamp or it is not a real date-time (day 32, month 13, hour 24).
    """
    stamp = F.regexp_extract(_col(file_name), STAMP_PATTERN, 0)
    return _ntz(_part(stamp, 1, 4), _part(stamp, 6, 2), _part(stamp, 9, 2),
                _part(stamp, 12, 2), _part(stamp, 15, 2))


def parse_minute_label(label: Column | str) -> Column:
    """Parse a 'yyyy-MM-dd HH:mm' label to TIMESTAMP_NTZ; NULL for anything else
    (the clean table stores the text 'null' for undated files)."""
    text = _col(label)
    valid = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$")
    ts = _ntz(_part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2),
              _part(text, 12, 2), _part(text, 15, 2))
    return F.when(valid, ts)


def minute_label(ts: Column | str) -> Column:
    """Format a time as the 'yyyy-MM-dd HH:mm' label; NULL stays NULL."""
    return F.date_format(_col(ts), MINUTE_LABEL_FORMAT)


def day_of(ts: Column | str) -> Column:
    """Calendar day of a zone-free time (DATE)."""
    return F.to_date(_col(ts))


def hour_of(ts: Column | str) -> Column:
    """A zone-free time truncated to the hour, still TIMESTAMP_NTZ."""
    c = _col(ts)
    return F.try_make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c),
                                    F.hour(c), F.lit(0), F.lit(0))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free time (BIGINT).

    Built from the calendar day and the time of day, so no session time zone
    (and no daylight-saving shift) takes part.
    """
    c = _col(ts)
    micros_of_day = (F.hour(c).cast("bigint") * 3_600_000_000 + F.minute(c).cast("bigint") * 60_000_000
                     + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint"))
    return F.unix_date(F.to_date(c)).cast("bigint") * 86_400_000_000 + micros_of_day


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours (DOUBLE) for zone-free times."""
    return (epoch_micros(end) - epoch_micros(start)) / 3.6e9


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in minutes (DOUBLE) for zone-free times."""
    return (epoch_micros(end) - epoch_micros(start)) / 6.0e7


def relative_to(path: Column | str, root: str) -> Column:
    """Path relative to a root folder.

    Both may come with or without a scheme and a bucket ('/data/landing',
    'file:///data/landing', 's3a://bucket'); only their path parts are compared.
    """
    root_path = re.sub(SCHEME_PATTERN, "", root).rstrip("/") + "/"
    c = F.regexp_replace(_col(path), SCHEME_PATTERN, "")
    return F.when(c.startswith(root_path), F.substring(c, len(root_path) + 1, 1 << 30)).otherwise(c)
