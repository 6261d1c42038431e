"""Column expressions built only from Spark built-ins, so they stay inside code generation."""

from ledgerline.functions.columns import (
    canonical_value, date_any_format, date_fixed_format, day_name, email_ok, flag_from_text,
    format_metric, hour_boundaries, integer_from_text, lower_email, nan_to_null,
    number_from_text, rating_from_word, timestamp_utc, title_case, trim_text, utc_date,
    week_start,
)
