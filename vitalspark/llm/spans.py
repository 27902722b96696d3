"""Column expressions on arrays of half-open spans, each a struct of ``start`` and ``end``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.functions.arrays import bind_once


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def slice_array(values: Column, bounds: Column) -> Column:
    """Slice an array by a non-empty span, avoiding the full copy ``slice`` makes in a lambda."""
    return F.transform(
        F.sequence(bounds["start"], bounds["end"] - 1), lambda i: F.get(values, i)
    )


def slice_bytes(data: Column, spans: Column) -> Column:
    """Extract the bytes of each span, binding ``data`` once to avoid copying it on every access."""

    def extract_slices(bound_data: Column) -> Column:
        return F.transform(
            spans,
            lambda s: F.substring(bound_data, s["start"] + 1, s["end"] - s["start"]),
        )

    return bind_once(data, extract_slices)


def merge_adjacent(starts: Column, ends: Column) -> Column:
    """Merge adjacent spans and return them sorted. The input spans must not overlap."""
    merged_starts = F.sort_array(F.array_except(starts, ends))
    merged_ends = F.sort_array(F.array_except(ends, starts))
    return F.zip_with(merged_starts, merged_ends, span)


def drop_empty_spans(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["end"] > s["start"])


def find_gaps(spans: Column, length: Column) -> Column:
    """Return the ranges between 0 and ``length`` not covered by the sorted, disjoint ``spans``."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length.cast("int"))
    return drop_empty_spans(F.zip_with(starts, ends, span))


def total_length(spans: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, s: acc + s["end"] - s["start"])
