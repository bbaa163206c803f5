"""An exact similarity join of documents in the metric space of Jaccard distances.

Each region is partitioned around pivots sampled from it. A member is assigned to the Voronoi cell of a
nearest pivot and replicated to the boundary window of every other cell that may contain a match by the
triangle inequality. Each cell and each pair of adjacent windows becomes a new region, split recursively
until it fits in one task. A pair is compared in at most one region, so links (similar pairs) are counted
without being materialized.

Unrelated texts are all at distance 1, so pivots cannot separate them. The initial regions are therefore
the candidate components, or islands (see :mod:`parceltide.llm.shingles`), within which distances vary.
A component's first pivot (its hub) is its most central set. The cell around it (the core) is known to be
connected and is never self-joined, so a large duplicate cluster costs one distance computation per member.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.llm.components import connected_components
from parceltide.llm.frames import (
    select_id_and_text,
    apply_dedup_decisions,
    only,
    settled,
)
from parceltide.llm.shingles import (
    prune_singletons,
    find_candidate_components,
    shingle_sets,
)
from parceltide.operators.joins import lookup

_MAX_PIVOTS = 32
_REGION_SHINGLES = 2_000_000
# Splits target the configured region size. The results are spread over many tasks and may exceed it by this factor.
_OVERSIZE_FACTOR = 6
_MEMBERS_PER_SALT = 32
# Pivots within this margin of the nearest count as tied. Otherwise near-duplicates of a text
# would all be assigned to its least edited copy, and their region would never shrink.
_TIE_MARGIN = 0.1
_FLOAT_TOLERANCE = 1e-9
_MATRIX_COLUMNS = 8192


def jaccard_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    count_links: bool = True,
    region_sets: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``n_rows``.
    Shingles are distinct n-grams of ``words`` words, split on ASCII whitespace with A-Z lowercased.
    A shorter document has a single shingle of all its words. Two documents are linked when the Jaccard
    similarity of their shingle sets is at least ``percent`` percent.
    ``component_id`` is the smallest id in the connected component. Disabling ``count_links`` omits ``n_links``
    and needs far fewer distance computations in large clusters. Candidate components with more than
    ``region_sets`` sets are split, which does not affect the result. Shingles are compared by 64-bit hash.

    Null and blank texts never match. Rows with the same id are treated as one document and counted in
    ``n_rows``. Null ids are dropped, extra columns are ignored, and empty input returns an empty DataFrame.
    """
    if not (words >= 1 and 0 < percent <= 100 and region_sets >= 2):
        raise ValueError(
            "Shingles need a word, regions two sets, and the percentage must be from 1 to 100."
        )
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    doc_digests = settled(
        shingle_sets(docs, words, share=0)
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("size", "digest")).alias("set"), F.count("*").alias("n_rows")
        )
        .select("doc_id", "set.*", "n_rows")
    )
    distinct_sets = settled(
        doc_digests.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    candidates = settled(prune_singletons(distinct_sets, docs, words, percent))
    sets = _build_full_shingle_sets(candidates, docs, doc_digests, words)
    with_hubs = _assign_hubs(
        find_candidate_components(sets, percent).join(candidates, "doc_id"),
        sets,
        percent,
        count_links,
    )
    core_edges = with_hubs.filter("in_core").selectExpr(
        "doc_id", "hub AS partner", "core_copies - copies AS links"
    )
    edges = settled(
        core_edges.union(
            join_regions(_build_initial_regions(with_hubs), sets, percent, region_sets)
        )
    )
    roots = connected_components(edges.select("doc_id", "partner")).withColumnRenamed(
        "node", "doc_id"
    )
    link_counts = edges.groupBy("doc_id").agg(F.sum("links").alias("links"))
    groups = (
        distinct_sets.join(roots, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(root, doc_id) AS root",
            "copies - 1 + coalesce(links, 0) AS links",
        )
    )
    return lookup(doc_digests, groups, ["digest"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS component_id",
        *["coalesce(links, 0) AS n_links"] * count_links,
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id from each :func:`jaccard_groups` cluster.

    All columns are preserved, and rows with a null id pass through unchanged.
    """
    groups = jaccard_groups(docs, words, percent, count_links=False)
    return apply_dedup_decisions(
        docs, groups.selectExpr("doc_id", "doc_id = component_id AS kept", "n_rows")
    )


def _build_full_shingle_sets(
    candidates: DataFrame, docs: DataFrame, doc_digests: DataFrame, words: int
) -> DataFrame:
    """Return one row per candidate document with its full shingle set."""
    sets = shingle_sets(only(docs, candidates), words)
    if not doc_digests.filter("n_rows > 1").isEmpty():
        sets = sets.dropDuplicates(["doc_id", "digest"]).join(
            candidates, ["doc_id", "digest"], "left_semi"
        )
    return settled(sets.drop("digest"))


def _assign_hubs(
    members: DataFrame, sets: DataFrame, percent: int, count_links: bool
) -> DataFrame:
    """Assign each candidate component member its ``hub`` and flag whether it is ``in_core`` or in the core's window.

    Members within the link radius are connected through the hub. Members within half that radius are
    all linked pairwise, which also determines their link counts.
    """
    members = settled(
        members.selectExpr(
            "cast(island AS string) AS region", "doc_id", "size", "copies", "centrality"
        )
    )
    hubs = settled(
        members.groupBy("region").agg(
            F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("cell"),
            F.ceil(F.count("*") / _MEMBERS_PER_SALT).alias("salts"),
        )
    )
    radius_divisor = 2 if count_links else 1
    radius = 1 - percent / 100
    salted = lookup(members, hubs.drop("cell"), ["region"], "inner")
    assignments = settled(
        _distances(salted, hubs.withColumn("doc_id", F.col("cell")), sets).selectExpr(
            *members.columns,
            "cell AS hub",
            f"{100 * radius_divisor} * (either - both) <= {100 - percent} * either AS in_core",
            f"distance <= {radius / radius_divisor + radius + _FLOAT_TOLERANCE}D AS in_window",
        )
    )
    core_sizes = (
        assignments.filter("in_core")
        .groupBy("region")
        .agg(F.sum("copies").alias("core_copies"))
    )
    return settled(lookup(assignments, core_sizes, ["region"]))


def _build_initial_regions(with_hubs: DataFrame) -> DataFrame:
    """Build two regions per candidate component: the non-core members, and the core paired with its window."""
    columns = ("doc_id", "size", "copies")
    non_core = with_hubs.filter("NOT in_core").selectExpr(
        "region", "0 AS side", *columns
    )
    core_windows = with_hubs.filter("in_window").selectExpr(
        "concat(region, '/core')", "if(in_core, 1, 2)", *columns
    )
    return non_core.union(core_windows)


def join_regions(
    regions: DataFrame, sets: DataFrame, percent: int, region_sets: int
) -> DataFrame:
    """Split regions until each fits in a task, then join within each, returning ``doc_id``, ``partner`` and ``links``.

    ``regions`` has ``region``, ``side``, ``doc_id``, ``size`` and ``copies``. Side 0 is self-joined, and
    side 1 is joined with side 2. The ``partner`` edges have the same connected components as the full
    similarity graph, and a document's ``links`` sum to the total ``copies`` of all sets linked to it.
    """
    leaf_regions = []
    while True:
        max_members = region_sets * (_OVERSIZE_FACTOR if leaf_regions else 1)
        fits_in_task = f"members <= 2 OR (members <= {max_members} AND weight <= {_REGION_SHINGLES})"
        regions = settled(_with_region_stats(regions))
        leaf_regions.append(regions.filter(fits_in_task))
        oversized = regions.filter(f"NOT ({fits_in_task})")
        if oversized.isEmpty():
            break
        regions = settled(_split(oversized, sets, 1 - percent / 100, region_sets))
    leaves = _with_shingles(
        reduce(DataFrame.union, leaf_regions).select(
            "region", "side", "doc_id", "copies"
        ),
        sets,
    )
    return leaves.groupBy("region").applyInArrow(
        lambda region: _join_region(region, percent),
        "doc_id long, partner long, links long",
    )


def _with_region_stats(regions: DataFrame) -> DataFrame:
    """Add each region's row count (``members``) and shingle count (``weight``), dropping regions with no pairs."""
    region_stats = regions.groupBy("region").agg(
        F.count("*").alias("members"),
        F.sum("size").alias("weight"),
        F.expr("count(*) > 1 AND (max(side) = 0 OR min(side) < max(side)) AS has_pair"),
    )
    return lookup(
        regions, region_stats.filter("has_pair").drop("has_pair"), ["region"], "inner"
    )


def _with_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    return members.join(
        only(sets.select("doc_id", "shingles"), members).hint("shuffle_merge"), "doc_id"
    )


def _distances(members: DataFrame, pivots: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute the Jaccard ``distance`` from each member to each pivot in its region.

    Also adds the intersection (``both``) and union (``either``) sizes. The join is salted to spread
    each region over ``salts`` keys.
    """
    salted_pivots = _with_shingles(pivots, sets).selectExpr(
        "region", "explode(sequence(0, salts - 1)) AS salt", "cell", "shingles AS pivot"
    )
    return (
        _with_shingles(
            members.withColumn("salt", F.pmod(F.xxhash64("doc_id"), "salts")), sets
        )
        .join(salted_pivots.hint("shuffle_merge"), ["region", "salt"])
        .withColumn("both", F.size(F.array_intersect("shingles", "pivot")))
        .withColumn("either", F.expr("size + size(pivot) - both"))
        .withColumn("distance", F.expr("1 - both / either"))
    )


def _pivot_distances(
    regions: DataFrame, sets: DataFrame, region_sets: int
) -> DataFrame:
    """Sample pivots per region and return each member's sorted Jaccard distances to them as ``pivots``."""
    size_ratio = f"greatest(members / {region_sets}, weight / {_REGION_SHINGLES})"
    members = regions.selectExpr(
        "*",
        "xxhash64(region, doc_id) AS draw",
        f"least(ceil(2.5 * {size_ratio}) + 1, {_MAX_PIVOTS}) AS cells",
        f"ceil(members / {_MEMBERS_PER_SALT}) AS salts",
    )
    sample_buckets = members.groupBy(
        "region", "salts", F.pmod("draw", "cells").alias("cell")
    )
    return (
        _distances(
            members,
            sample_buckets.agg(F.min_by("doc_id", "draw").alias("doc_id")),
            sets,
        )
        .groupBy("region", "side", "doc_id", "size", "copies")
        .agg(F.sort_array(F.collect_list(F.struct("distance", "cell"))).alias("pivots"))
    )


def _split(
    regions: DataFrame, sets: DataFrame, radius: float, region_sets: int
) -> DataFrame:
    """Partition each region into Voronoi cells and window pairs.

    If x is in the cell of pivot p and y is within ``radius`` of x, then p is at most
    ``2 * radius`` plus the tie margin further from y than y's own nearest pivot.
    """

    def cells_within_sql(margin: float) -> str:
        return f"filter(pivots, p -> p.distance <= pivots[0].distance + {margin}D).cell"

    assignments = (
        _pivot_distances(regions, sets, region_sets)
        .withColumn("nearest", F.expr(cells_within_sql(_TIE_MARGIN)))
        .withColumn(
            "home",
            F.expr(
                "nearest[cast(pmod(xxhash64(doc_id, region), size(nearest)) AS int)]"
            ),
        )
        .withColumn(
            "facing",
            F.explode(
                F.expr(cells_within_sql(2 * radius + _TIE_MARGIN + _FLOAT_TOLERANCE))
            ),
        )
        .withColumn(
            "side",
            F.expr("if(side > 0 OR home = facing, side, if(home < facing, 1, 2))"),
        )
    )
    region_expr = "concat(region, '/', if(side = 2, concat(facing, '-', home), concat(home, '-', facing))) AS region"
    return assignments.selectExpr(region_expr, "side", "doc_id", "size", "copies")


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product. Only off-diagonal entries are valid."""
    _, column, doc_freq = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_freq[column] > 1
    row = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    column = (np.cumsum(doc_freq > 1) - 1)[column[is_shared]]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = np.count_nonzero(doc_freq > 1)
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        in_chunk = (column >= start) & (column < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _join_region(region: pa.Table, percent: int) -> pa.Table:
    ids, sides, copies = (
        region[name].to_numpy() for name in ("doc_id", "side", "copies")
    )
    sets = region["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(sets.flatten().to_numpy(), sizes)
    is_candidate_pair = (sides[:, None] != sides) if sides[0] else (ids[:, None] != ids)
    adjacency = is_candidate_pair & (
        100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
    )
    labels, previous_labels = ids, None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1),
            labels,
        )
    return pa.table(
        {"doc_id": ids, "partner": labels, "links": adjacency @ copies}
    ).filter(adjacency.any(axis=1))
