"""Publisher id cleaning.

Raw publisher ids arrive dirty: suffixed ('va-123-promo'), upper case, with
spaces, empty, as JSON numbers, or hundreds of characters long. The clean-up
rule keeps short ids as they are and cuts long ones to their leading
'va-ddd' / 'VA-ddd' code; a long id without such a code becomes the empty
string. A missing id becomes the text 'null', so it stays a countable group.
Case is kept and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ids up to this many characters pass unchanged.
MAX_PLAIN_LENGTH = 6
# Leading publisher code kept from a longer id: 'va-' or 'VA-' and three ASCII digits.
ID_CODE_PATTERN = r"^(va-[0-9]{3}|VA-[0-9]{3})"
# Text that stands for a missing id in the clean table.
MISSING_ID = "null"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut_long_id(raw: Column | str, max_length: int = MAX_PLAIN_LENGTH,
                pattern: str = ID_CODE_PATTERN) -> Column:
    """Shorten ids longer than ``max_length`` to their leading code ('' if none).

    NULL stays NULL, so this can run before the place of the id is chosen.
    """
    c = _col(raw)
    return F.when(F.char_length(c) > max_length, F.regexp_extract(c, pattern, 1)).otherwise(c)


def clean_publisher_id(raw: Column | str, max_length: int = MAX_PLAIN_LENGTH,
                       pattern: str = ID_CODE_PATTERN, missing: str = MISSING_ID) -> Column:
    """The clean id: the missing-id text for NULL, else :func:`cut_long_id`.

    Cleaning a clean id again changes nothing.
    """
    return F.coalesce(cut_long_id(raw, max_length, pattern), F.lit(missing))


def id_outcome(raw: Column | str, clean: Column | str) -> Column:
    """How cleaning treated an id: 'filled', 'kept', 'cut' or 'emptied'."""
    r, c = _col(raw), _col(clean)
    return (F.when(r.isNull(), F.lit("filled"))
            .when(c == r, F.lit("kept"))
            .when(c == F.lit(""), F.lit("emptied"))
            .otherwise(F.lit("cut")))
