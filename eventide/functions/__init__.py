"""Column expressions shared by the jobs; all run inside the JVM."""

from eventide.functions.text import (by_non_word, by_space, non_empty_pieces,
                                     utf16_length)
from eventide.functions.numbers import parse_int32, parse_int64, parse_signed_int32
from eventide.functions.times import (epoch_ms_to_utc_text, parse_utc_seconds_text,
                                      to_epoch_millis)
from eventide.functions.payload import payload_suffix, format_record

__all__ = [
    "by_space", "by_non_word", "non_empty_pieces", "utf16_length",
    "parse_int32", "parse_int64", "parse_signed_int32",
    "epoch_ms_to_utc_text", "parse_utc_seconds_text", "to_epoch_millis",
    "payload_suffix", "format_record",
]
