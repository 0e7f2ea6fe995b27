"""Edit-distance similarity joins that find every match without comparing all pairs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.operators.joins import join_lookup
from priceflow.sources.scratch import materialize

MAX_BUCKET_ENTRIES = 64


def _remove_substring(text: Column, start: Column, length: Column | int) -> Column:
    """Remove `length` characters from the text at the zero-based offset `start`."""
    return F.concat(F.left(text, start), F.substr(text, start + length + 1))


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return enough edges between the `id`s of distinct `text`s to connect all pairs at edit distance 1.

    Texts that are equal after deleting the same position differ by one substitution, so each is connected
    to the lowest id in its group rather than to every other member. A text that equals another full text
    after one deletion is connected to that text.
    """
    text = F.col("text")
    variants = (
        texts.filter(text != "")
        .select(
            "id",
            "text",
            F.explode(F.sequence(F.lit(0), F.length(text) - 1)).alias("cut_at"),
        )
        .select(
            "id", "cut_at", _remove_substring(text, F.col("cut_at"), 1).alias("text")
        )
    )
    variant_groups = variants.groupBy("cut_at", "text").agg(
        F.min("id").alias("other_id"), F.count("*").alias("texts")
    )
    substitutions = join_lookup(
        variants, variant_groups.filter(F.col("texts") > 1), ["cut_at", "text"], "inner"
    )
    deletions = join_lookup(
        variants, texts.select("text", F.col("id").alias("other_id")), ["text"], "inner"
    )
    return substitutions.select("id", "other_id").union(
        deletions.select("id", "other_id")
    )


def _refine_buckets(
    df: DataFrame, num_segments: int, alignments: list[tuple[int, int, int]]
) -> DataFrame:
    """Assign each row to one sub-bucket per alignment, removing the aligned segment from its `rest`.

    An alignment is (segment index, length of `rest` minus that of the entry's, shift of the segment's position).
    """
    structs_sql = ", ".join(
        f"struct({segment}, {length_diff}, {shift})"
        for segment, length_diff, shift in alignments
    )
    remainder = F.col("rest")
    segment = F.col("segment")
    entry_length = F.length(remainder) - F.col("longer")
    segment_start, segment_end = (
        (entry_length * boundary / num_segments).cast("int")
        for boundary in (segment, segment + 1)
    )
    start = segment_start + F.col("moved")
    length = segment_end - segment_start
    return (
        df.select(
            "*",
            F.inline(F.expr(f"array({structs_sql})")).alias(
                "segment", "longer", "moved"
            ),
        )
        .filter(
            (entry_length >= 0) & (start >= 0) & (start + length <= F.length(remainder))
        )
        .select(
            "scope",
            "text",
            F.xxhash64(
                "bucket", entry_length, segment, F.substr(remainder, start + 1, length)
            ).alias("bucket"),
            _remove_substring(remainder, start, length).alias("rest"),
        )
    )


def find_fuzzy_matches(
    probes: DataFrame,
    entries: DataFrame,
    max_distance: int,
    max_bucket_entries: int = MAX_BUCKET_ENTRIES,
) -> DataFrame:
    """Return all (`scope`, `probe`, `entry`, `distance`) matches within `max_distance` from two (scope, text) tables.

    Each entry is split into `max_distance + 1` segments. By the pigeonhole principle, any matching probe
    contains one of them unchanged, at a bounded shift. Segments serve as blocking keys: only texts that
    share a bucket are compared. Oversized buckets, such as those for common words in names, are split
    recursively on the remaining text until each bucket is small or its entries are nearly identical.
    """
    num_segments = max_distance + 1
    shifts = range(-max_distance, max_distance + 1)
    entry_alignments = [(segment, 0, 0) for segment in range(num_segments)]
    # Some unchanged segment i has at most i edits to its left and the remaining edits to its right.
    probe_alignments = [
        (segment, length_diff, shift)
        for segment in range(num_segments)
        for length_diff in shifts
        for shift in shifts
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    initial_columns = {"bucket": F.xxhash64("scope"), "rest": F.col("text")}
    probes, entries = (
        df.toDF("scope", "text").withColumns(initial_columns)
        for df in (probes, entries)
    )

    candidates = []
    while True:
        entries = materialize(_refine_buckets(entries, num_segments, entry_alignments))
        probes = _refine_buckets(probes, num_segments, probe_alignments)
        oversized_buckets = materialize(
            entries.filter(F.length("rest") > max_distance)
            .groupBy("bucket")
            .count()
            .filter(F.col("count") > max_bucket_entries)
        )
        leaf_entries = entries.join(oversized_buckets, "bucket", "left_anti")
        candidates.append(
            probes.select("scope", "bucket", F.col("text").alias("probe")).join(
                leaf_entries.select("scope", "bucket", F.col("text").alias("entry")),
                ["scope", "bucket"],
            )
        )
        if oversized_buckets.isEmpty():
            break
        probes = materialize(
            probes.join(oversized_buckets, "bucket", "left_semi").distinct()
        )
        entries = join_lookup(
            entries, probes.select("bucket").distinct(), ["bucket"], "left_semi"
        )

    return (
        reduce(DataFrame.union, candidates)
        .select(
            "scope",
            "probe",
            "entry",
            F.levenshtein("probe", "entry", max_distance).alias("distance"),
        )
        .filter(F.col("distance").between(0, max_distance))
        .distinct()
    )
