"""Built-in expressions for finding, extracting and replacing text spans.

Offsets are zero-based code point positions, and ends are exclusive. All expressions run in roughly
linear time in the text length, regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    array_prepend,
    call_function,
    concat,
    concat_ws,
    decode,
    encode,
    format_string,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

# Control characters used to delimit matches and to mask text excluded from a search.
MARKER_CHAR = "\x01"
MASK_CHAR = "\x02"
UTF32_BYTES = 4
UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside lambdas."""
    return get(transform(F.array(value), lambda bound: body(bound)), 0)


def running(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride at each step."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            combined = combine(get(acc, index - stride), value)
            return when(index >= stride, combined).otherwise(value)

        return transform(acc, combine_with_previous)

    def scan(array: Column) -> Column:
        strides = transform(
            sequence(lit(0), length(F.bin(size(array))) - 1),
            lambda level: call_function("shiftleft", lit(1), level),
        )
        nullable_array = transform(array, lambda _, index: get(array, index))
        return aggregate(strides, nullable_array, scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regular expression.

    Each match has ``start``, ``end``, ``value``, and the text ``before`` and ``after`` it, up to
    the adjacent matches.
    """
    sanitized = replace(text, lit(MARKER_CHAR), lit(MASK_CHAR))
    delimited = regexp_replace(sanitized, pattern, f"{MARKER_CHAR}$0{MARKER_CHAR}")

    def build_matches(parts: Column, ends: Column) -> Column:
        def build_match(index: Column) -> Column:
            return struct(
                get(ends, index - 1).alias("start"),
                get(ends, index).alias("end"),
                get(parts, index).alias("value"),
                get(parts, index - 1).alias("before"),
                get(parts, index + 1).alias("after"),
            )

        match_indices = F.filter(
            sequence(lit(0), size(parts) - 1), lambda index: index % 2 == 1
        )
        return transform(match_indices, build_match)

    def locate_matches(parts: Column) -> Column:
        lengths = transform(parts, lambda part: length(part))
        return let(running(lengths), lambda ends: build_matches(parts, ends))

    return let(split(delimited, MARKER_CHAR), locate_matches)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the text of each span, or an empty string if its end precedes its start."""

    # UTF-32 is fixed-width, so a span can be sliced by offset without scanning the text.
    def extract_span(utf32: Column, span: Column) -> Column:
        num_bytes = greatest(span.end - span.start, lit(0)) * UTF32_BYTES
        span_bytes = substring(utf32, span.start * UTF32_BYTES + 1, num_bytes)
        return decode(concat(lit(UTF32_BOM), span_bytes), "UTF-32")

    utf32 = encode(make_valid_utf8(text), "UTF-32")
    return let(
        utf32, lambda utf32: transform(spans, lambda span: extract_span(utf32, span))
    )


def replace_spans(
    text: Column, spans: Column, replacer: Callable[[Column, Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by start and may overlap.

    ``replacer`` receives a span and the maximum end offset of the preceding spans.
    """

    def rebuild_text(max_ends: Column) -> Column:
        starts = array_append(spans.start, length(text))
        gaps = zip_with(
            max_ends, starts, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )
        replacements = transform(
            spans, lambda span, index: replacer(span, get(max_ends, index))
        )
        segments = zip_with(
            extract_span_texts(text, gaps),
            replacements,
            lambda a, b: concat_ws("", a, b),
        )
        return concat_ws("", segments)

    max_ends = running(array_prepend(spans.end, 0), greatest)
    return when(size(spans) > 0, let(max_ends, rebuild_text)).otherwise(text)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace every character covered by the sorted ``spans`` with ``MASK_CHAR``."""

    def build_mask(span: Column, previous_end: Column) -> Column:
        return repeat(lit(MASK_CHAR), span.end - greatest(span.start, previous_end))

    return replace_spans(text, spans, build_mask)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each run of overlapping sorted spans with a placeholder such as ``[EMAIL]``."""

    def build_placeholder(span: Column, previous_end: Column) -> Column:
        return when(span.start >= previous_end, format_string("[%s]", upper(span.kind)))

    return replace_spans(text, spans, build_placeholder)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then in ``kinds`` order (unlisted kinds last), then by their fields."""

    def add_sort_key(span: Column) -> Column:
        kind_position = array_position(lit(list(kinds)), span.kind)
        rank = when(kind_position > 0, kind_position).otherwise(len(kinds) + 1)
        return struct(span.start.alias("start"), rank.alias("rank"), span.alias("span"))

    return sort_array(transform(spans, add_sort_key)).span
