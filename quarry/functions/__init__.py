"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from quarry.functions.jsonfn import arrays_equal_length, is_json_array, json_int, json_object, parse_json_array
from quarry.functions.numeric import (exact_mean_half_up, nan_to_null, profit, repair_sign,
                                      roi_percentage, round_half_even, round_half_up,
                                      zero_to_null)
from quarry.functions.temporal import (duration_seconds, format_local_time, latest_of,
                                       null_if_before, parse_date, timestamp_text, utc_date, utc_wall_time)
from quarry.functions.text import clean_text, normalize_email, starts_with_digit, strip_whitespace, title_case

__all__ = [
    "arrays_equal_length", "clean_text", "duration_seconds", "exact_mean_half_up", "format_local_time",
    "is_json_array", "json_int", "json_object", "latest_of", "nan_to_null", "normalize_email", "null_if_before",
    "parse_date", "parse_json_array", "profit", "repair_sign", "roi_percentage", "round_half_even", "round_half_up",
    "starts_with_digit", "strip_whitespace", "timestamp_text", "title_case",
    "utc_date", "utc_wall_time", "zero_to_null",
]
