"""Column -> Column functions: file names and times, publisher ids, arithmetic."""

from clicktrends.functions.files import (
    day_of,
    decoded_path,
    epoch_micros,
    file_name_of,
    file_time,
    hour_of,
    hours_between,
    minute_label,
    minutes_between,
    parse_minute_label,
    relative_to,
    source_dir_of,
)
from clicktrends.functions.ids import clean_publisher_id, cut_long_id, id_outcome
from clicktrends.functions.numbers import floor_div

__all__ = [
    "clean_publisher_id", "cut_long_id", "day_of", "decoded_path", "epoch_micros", "file_name_of",
    "file_time", "floor_div", "hour_of", "hours_between", "id_outcome", "minute_label", "minutes_between",
    "parse_minute_label", "relative_to", "source_dir_of",
]
