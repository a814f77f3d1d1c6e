"""Groups of near-duplicate documents, from MinHash bands and exact Jaccard similarity.

No bucket is capped and none is expanded into pairs. Instead the work shrinks in four exact steps:

1. Documents with equal shingle sets are represented by the one of smallest id.
2. Each bucket is led by its best-connected member. The *circle* of a leader is everyone in the buckets
   it leads, and each of them is compared with the leader. That settles a group of near copies of any
   size with about one comparison per member.
3. Members of a circle may still resemble each other and not the leader. But a shingle that a member
   shares with nobody it is not yet linked to can only lower a similarity, and members with too many of
   those cannot gain a link. That empties the circles which a common template or passage has filled.
4. What remains is compared block against block, each tile in its own task, skipping the pairs that
   are both linked to the leader. A tile returns a spanning forest, not its pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_and,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedmend.llm.frames import (
    materialize,
    restore_columns,
    stash_columns,
    apply_bloom_filter,
)
from feedmend.llm.minhash import MinHash
from feedmend.operators.components import connected_components
from feedmend.operators.joins import distinct_non_null_keys, lookup

# A block holds about this many shingles. Each member is charged some more, which bounds their number too.
BLOCK_SHINGLES = 1 << 19
_MEMBER_OVERHEAD = 512
_COLUMNS_PER_MATMUL = 2048
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of ``threshold`` or more, and follow the links.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and
    ``kept`` (whether that is its own). Every link is confirmed on the whole sets, in integers, so a
    similarity exactly at the threshold links.

    A null or wordless text is linked with nothing, and texts of any length are used whole. An id stands
    for one text: repeated rows get the same result, and a row without an id takes no part and is kept.
    Other columns are ignored, and no documents give no rows.
    """
    if not 0 < threshold <= 1 or minhash.miss_probability(threshold) > 0.01:
        raise ValueError(
            f"{minhash} cannot find the pairs of similarity {threshold}: use more or shorter bands"
        )
    similarity = Fraction(threshold).limit_denominator(10_000)
    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    signed = materialize(minhash.sign(texts))
    comparable = signed.filter((col("n_shingles") > 0) & col("id").isNotNull())

    circles = materialize(
        _build_candidate_groups(
            comparable.groupBy("digest", "buckets").agg(F.min("id").alias("id"))
        )
    )
    involved = circles.select(explode(array("leader", "id")).alias("id"))
    fetched = (
        apply_bloom_filter(texts, involved, "id")
        .dropDuplicates(["id"])
        .join(involved.distinct(), "id")
    )
    sets = materialize(minhash.shingle(fetched))
    compared = materialize(_compare_with_leader(circles, sets, similarity))
    unsettled = _find_unresolved_members(compared, sets, similarity)
    links = compared.filter("linked").select(
        col("leader").alias("a"), col("id").alias("b")
    )
    nodes = connected_components(
        links.unionByName(
            _find_edges_by_tile(unsettled, sets, similarity, block_shingles)
        )
    )

    smallest = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    representatives = comparable.groupBy("digest").agg(F.min("id").alias("node"))
    groups = representatives.join(
        lookup(nodes, smallest, ["component"]), "node", "left"
    )
    component = when(col("id").isNotNull(), coalesce("smallest", "node", "id"))
    return lookup(signed, groups, ["digest"]).select(
        col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """The documents that ``near_duplicate_groups`` keeps, with their own columns. Of repeated rows one stays."""
    copies = find_near_duplicate_groups(documents, threshold, minhash).filter(
        ~col("kept")
    )
    rows = stash_columns(documents, doc_id="doc_id")
    has_id = col("doc_id").isNotNull()
    # No id is hot once repeats are gone, so a plain join can reuse their shuffle and the texts move only once.
    originals = (
        rows.filter(has_id)
        .dropDuplicates(["doc_id"])
        .join(distinct_non_null_keys(copies, "doc_id"), "doc_id", "anti")
    )
    return restore_columns(originals.unionByName(rows.filter(~has_id)), documents)


def _is_similar(shared, size, other_size, similarity: Fraction):
    """Whether intersection over union reaches the similarity; for columns and NumPy arrays alike."""
    return (
        shared * similarity.denominator
        >= (size + other_size - shared) * similarity.numerator
    )


def _build_candidate_groups(signed: DataFrame) -> DataFrame:
    """Each ``leader`` with the ``id`` of everyone else in the buckets that it leads.

    The member of the lowest ``rank`` leads: the one whose buckets are fullest. A window over an id sees
    at most one row per band.
    """
    postings = signed.select("id", explode("buckets").alias("bucket"))
    shared = (
        postings.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    rank = struct(
        (-F.sum("size").over(Window.partitionBy("id"))).alias("isolation"), "id"
    ).alias("rank")
    members = materialize(
        lookup(postings, shared, ["bucket"], "inner").select("id", "bucket", rank)
    )
    led = lookup(
        members.drop("rank"),
        members.groupBy("bucket").agg(F.min("rank").alias("rank")),
        ["bucket"],
        "inner",
    )
    return (
        led.select(col("rank.id").alias("leader"), "rank", "id")
        .filter(col("id") != col("leader"))
        .distinct()
    )


def _compare_with_leader(
    circles: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Add whether each member is ``linked`` to its leader. Members with the same ``label`` are connected."""
    pairs = lookup(
        circles.join(sets, "id"), sets.toDF("leader", "led_by"), ["leader"], "inner"
    )
    shared = array_intersect("shingles", "led_by")
    sizes = (
        F.size(shingles).cast("long") for shingles in (shared, "shingles", "led_by")
    )
    compared = pairs.select(
        "leader", "rank", "id", _is_similar(*sizes, similarity).alias("linked")
    )
    best_link = F.min(when(col("linked"), col("rank"))).over(Window.partitionBy("id"))
    return compared.select(
        "leader", "id", "linked", coalesce(best_link["id"], "id").alias("label")
    )


def _find_unresolved_members(
    compared: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """The members that could still gain a link within their circle, with the ``size`` of their sets."""
    is_mixed = F.min("label") != F.max("label")
    is_open = (is_mixed & ~bool_and("linked")).alias("is_open")
    members = lookup(
        compared,
        compared.groupBy("leader").agg(is_open).filter("is_open"),
        ["leader"],
        "left_semi",
    )

    labelled = sets.join(members.groupBy("id").agg(F.min("label").alias("label")), "id")
    postings = labelled.select(
        "id",
        "label",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    contested = (
        postings.groupBy("shingle").agg(is_mixed.alias("is_mixed")).filter("is_mixed")
    )
    overlaps = lookup(postings, contested, ["shingle"], "left_semi").groupBy("id")
    counted = overlaps.agg(
        F.min("size").cast("long").alias("size"), F.count("*").alias("contested")
    )

    size, shared = col("size"), col("contested")
    hopeful = materialize(
        compared.join(
            counted.filter(_is_similar(shared, size, shared, similarity)), "id"
        )
    )
    circles = (
        hopeful.groupBy("leader")
        .agg(is_open, F.min(size - shared).alias("least_private"))
        .filter("is_open")
    )
    best_partner = shared + col("least_private")
    members = lookup(hopeful, circles, ["leader"], "inner").filter(
        _is_similar(shared, size, best_partner, similarity)
    )
    return members.select("leader", "id", "linked", "size")


def _find_edges_by_tile(
    members: DataFrame, sets: DataFrame, similarity: Fraction, block_shingles: int
) -> DataFrame:
    """The blocks of a circle's unlinked members come first; each meets itself and every later block."""
    linked, block = col("linked"), col("block")

    def blocks_for(chosen):
        return ceil(
            F.sum(when(chosen, col("size") + _MEMBER_OVERHEAD).otherwise(0))
            / block_shingles
        )

    counts = members.groupBy("leader").agg(
        blocks_for(~linked).alias("loose"), blocks_for(linked).alias("bound")
    )
    loose = col("loose")
    bound = col("bound")
    lot = xxhash64("id")
    dealt = (
        lookup(members, counts, ["leader"], "inner")
        .join(sets, "id")
        .select(
            "leader",
            "id",
            "shingles",
            when(linked, loose + pmod(lot, bound))
            .otherwise(pmod(lot, loose))
            .alias("block"),
            explode(
                sequence(lit(0), when(linked, loose).otherwise(loose + bound) - 1)
            ).alias("other"),
        )
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compute_tile_edges(tile, similarity)

    tiles = dealt.withColumns(
        {"low": least(block, "other"), "high": greatest(block, "other")}
    )
    return tiles.groupBy("leader", "low", "high").applyInArrow(
        compare, "a long, b long"
    )


def _compute_tile_edges(tile: pa.Table, similarity: Fraction) -> pa.Table:
    ids = tile["id"].to_numpy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    shared = _compute_intersection_sizes(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes, left, right
    )
    rows, columns = np.nonzero(
        _is_similar(shared, sizes[left, None], sizes[right], similarity)
    )
    roots = ids[_find_roots(len(ids), np.stack([left[rows], right[columns]]))]
    return pa.table([roots[roots != ids], ids[roots != ids]], schema=_EDGE_SCHEMA)


def _compute_intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Multiply 0/1 matrices of sets by shingles, a strip at a time, leaving out shingles that only one set has."""
    order = np.argsort(shingles)
    owners = np.repeat(np.arange(len(sizes)), sizes)[order]
    shingles = shingles[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    owners = owners[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    shared = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_MATMUL):
        cells = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_MATMUL]))
        strip = np.zeros((len(sizes), _COLUMNS_PER_MATMUL), np.float32)
        strip[owners[cells], columns[cells] - start] = 1
        shared += (strip[left] @ strip[right].T).astype(np.int64)
    return shared


def _find_roots(count: int, links: np.ndarray) -> np.ndarray:
    """Union-find on arrays: hook the larger root of each link under the smaller, then shorten all paths."""
    root = np.arange(count)
    while (links := links[:, links[0] != links[1]]).size:
        np.minimum.at(root, links.max(axis=0), links.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        links = root[links]
    return root
