"""Column expressions built only from Spark's built-in functions."""

from contrail.functions.text import (
    aircraft_lookup_key,
    aircraft_segment_key,
    clean_code,
    description_key,
    first_digit_run,
    null_tokens_to_null,
    strip,
    to_number,
    zfill,
)
from contrail.functions.clock import add_clock_minutes, clock_hhmm, clock_minutes, hhmm_minutes, pad_clock, pad_clocks
from contrail.functions.dates import (
    add_flight_date,
    compose_event_time,
    day_start,
    parse_flight_date,
    parse_observation_time,
    round_quarter_hour,
    utc_clock,
    utc_date,
)

__all__ = [
    "aircraft_lookup_key",
    "aircraft_segment_key",
    "clean_code",
    "description_key",
    "first_digit_run",
    "null_tokens_to_null",
    "strip",
    "to_number",
    "zfill",
    "add_clock_minutes",
    "add_flight_date",
    "clock_hhmm",
    "clock_minutes",
    "hhmm_minutes",
    "pad_clock",
    "pad_clocks",
    "compose_event_time",
    "day_start",
    "parse_flight_date",
    "parse_observation_time",
    "round_quarter_hour",
    "utc_clock",
    "utc_date",
]
