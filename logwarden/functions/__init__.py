"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` made of Spark built-in
functions, so it stays inside whole-stage code generation.
"""

from logwarden.functions.jsonfields import (
    CORRUPT, checked_record, is_json_object, is_quoted, json_record, may_hold_text, record_ok, utf8_text,
    repaired_text,
)
from logwarden.functions.times import (
    bucket_start, epoch_seconds, event_time, iso_utc_seconds, utc_day,
    interval_seconds,
)
from logwarden.functions.text import (
    tokens, token, word_after, text_after, last_colon_suffix,
)
