"""An exact edit distance self-join that avoids all-pairs comparison within a block.

Strings are compared only if they share a signature. Two signature schemes are each guaranteed to
find every pair within two edits:

* Segments (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Two edits leave one of a string's three
  segments intact. This needs few signatures, but in a large block many strings share a segment.
* Deletions (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). Both
  strings become equal after deleting at most two characters from each. This needs many
  signatures, but only strings within four edits share one, regardless of block size.

Large blocks therefore use deletions, except for long strings, which have too many deletion variants. If
two matching long strings share a segment, their remainders without it are also within two edits. Each
segment thus defines a sub-block (``scope``) in which the remainders are matched the same way. This avoids
skewed join keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    xxhash64,
)

from feedmend.operators.conform import union_all
from feedmend.operators.joins import lookup
from feedmend.sources.scratch import checkpoint

MAX_EDIT_DISTANCE = 2
LARGE_BLOCK_THRESHOLD = 500
LONG_TEXT_LENGTH = 48

_BLOCKING_KEYS = ("block", "scope")
_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1
# A placement is (length_diff, segment_idx, shift), where the segmented string is ``length_diff`` shorter.
# A segment can have at most ``segment_idx`` edits before it and the rest after it, which bounds the shift.
_INDEX_PLACEMENTS = [(0, segment_idx, 0) for segment_idx in range(_NUM_SEGMENTS)]
_PROBE_PLACEMENTS = [
    (length_diff, segment_idx, shift)
    for length_diff in range(MAX_EDIT_DISTANCE + 1)
    for segment_idx in range(_NUM_SEGMENTS)
    for shift in range(-segment_idx, segment_idx + 1)
    if abs(length_diff - shift) <= MAX_EDIT_DISTANCE - segment_idx
]


def find_similar_text_pairs(
    texts: DataFrame, large_block_threshold: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Find all pairs of distinct ``text`` values in the same ``block`` that are at most two edits apart.

    Returns ``block``, ``left_text``, ``right_text`` and ``distance``, where ``left_text < right_text``.
    """
    entries = texts.select(
        "block", "text", lit(0).cast("long").alias("scope"), col("text").alias("rest")
    )
    in_large_block = col("crowded").isNotNull()
    length = F.length("rest")
    candidates = []
    while not candidates or not entries.isEmpty():
        entries = entries.distinct()
        large_blocks = (
            entries.groupBy(*_BLOCKING_KEYS)
            .count()
            .filter(col("count") > large_block_threshold)
        )
        flagged = checkpoint(
            lookup(
                entries,
                large_blocks.select(*_BLOCKING_KEYS, lit(True).alias("crowded")),
                _BLOCKING_KEYS,
            )
        )
        candidates.append(_find_candidates_by_segment(flagged.filter(~in_large_block)))
        candidates.append(
            _find_candidates_by_deletion(
                flagged.filter(
                    in_large_block & (length <= LONG_TEXT_LENGTH + MAX_EDIT_DISTANCE)
                )
            )
        )
        entries = _explode_segments(
            flagged.filter(in_large_block & (length > LONG_TEXT_LENGTH)),
            _PROBE_PLACEMENTS,
        )
    pairs = union_all(candidates).select(
        "block",
        least("text", "other").alias("left_text"),
        greatest("text", "other").alias("right_text"),
        levenshtein("text", "other", MAX_EDIT_DISTANCE).alias("distance"),
    )
    return pairs.filter(col("distance") > 0).distinct()


def _find_candidates_by_segment(texts: DataFrame) -> DataFrame:
    """Join each string's segments to their possible positions in strings of equal or greater length."""
    index_df = _explode_segments(texts, _INDEX_PLACEMENTS).select(
        *_BLOCKING_KEYS, col("text").alias("other")
    )
    return (
        _explode_segments(texts, _PROBE_PLACEMENTS)
        .join(index_df, list(_BLOCKING_KEYS))
        .select("block", "text", "other")
    )


def _explode_segments(
    texts: DataFrame, placements: list[tuple[int, int, int]]
) -> DataFrame:
    """Emit one row per placement, hashing its segment into ``scope`` and removing the segment from ``rest``."""
    exploded = texts.withColumn(
        "placement", explode(array(*(lit(list(placement)) for placement in placements)))
    )
    length_diff, segment_idx, shift = (col("placement")[i] for i in range(3))
    length = F.length("rest") - length_diff
    start, end = (
        (length * boundary / _NUM_SEGMENTS).cast("int")
        for boundary in (segment_idx, segment_idx + 1)
    )
    scope = xxhash64(
        "scope", length, segment_idx, col("rest").substr(start + shift + 1, end - start)
    )
    remainder = overlay("rest", lit(""), start + shift + 1, end - start)
    return exploded.select(
        "block", "text", scope.alias("scope"), remainder.alias("rest")
    )


def _find_candidates_by_deletion(texts: DataFrame) -> DataFrame:
    """Pair strings that are equal after deleting up to two characters from each. Deleting past the end is a no-op."""
    variants = texts.select(*_BLOCKING_KEYS, "text", "rest", lit(0).alias("cut"))
    for _ in range(MAX_EDIT_DISTANCE):
        deletions = variants.withColumn(
            "cut", explode(sequence("cut", F.length("rest")))
        )
        variants = deletions.withColumn(
            "rest", overlay("rest", lit(""), col("cut") + 1, 1)
        )
    hashed = variants.select(
        "block", "text", xxhash64(*_BLOCKING_KEYS, "rest").alias("signature")
    )
    neighbours = collect_set("text").over(Window.partitionBy("signature", "block"))
    pairs = hashed.withColumn("neighbours", neighbours).select(
        "block", "text", explode("neighbours").alias("other")
    )
    return pairs.filter(col("text") < col("other"))
