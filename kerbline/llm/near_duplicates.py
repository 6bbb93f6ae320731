"""Near-duplicate detection based on the Jaccard similarity of word shingles.

Documents with identical shingle sets are collapsed into one node. The Chosen Path search groups the
nodes into candidate components (``hood``), and an exact comparison of the full texts finds the
links within each. Links are reduced locally to counts and spanning edges, so the full list of pairs
is never written out.

Large components are compared in tiles of bounded size. A component's core consists of the sets
within half the maximum Jaccard distance of its majority-vote centroid. By the triangle inequality,
all core sets are linked to each other, so they are only compared with non-core (rim) sets. A very
large group of nearly identical documents therefore takes linear time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_batches,
    iter_text_slices,
)
from kerbline.llm.bloom import apply_bloom_filter
from kerbline.llm.chosen_path import EMBEDDING_SCHEMA, ChosenPath, embed
from kerbline.llm.columns import sanitize_utf8, row_struct
from kerbline.llm.shingles import SHINGLE_WORDS, distinct, shingle_sets
from kerbline.operators.components import (
    connected_components,
    local_connected_components,
)
from kerbline.operators.skew import skew_join
from kerbline.session import get_shuffle_partitions
from kerbline.sources.scratch import Workspace, materialize

DEFAULT_SEARCH = ChosenPath()
BLOCK_VOLUME = 300_000
VOLUME_PER_SET = 500
SHINGLES_PER_PRODUCT = 2048


def near_duplicate_classes(
    docs: DataFrame,
    search: ChosenPath = DEFAULT_SEARCH,
    width: int = SHINGLE_WORDS,
    block_volume: int = BLOCK_VOLUME,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for every row.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``search.threshold``. ``n_links`` is the number of other rows linked to a row. A class is a
    connected component, identified by its smallest non-null ``doc_id``. Links are verified exactly,
    so there are no false positives.

    A text shorter than ``width`` words is a single shingle. Texts without words are duplicates of
    each other. Rows with a null or repeated ``doc_id`` are treated like any other document. Each
    tile of the exact comparison holds about ``2 * block_volume`` shingles.
    """
    clusters = _cluster_documents(docs, search, width, block_volume)
    return clusters.select("doc_id", "class_id", "class_size", "n_links")


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPath = DEFAULT_SEARCH, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row per class, with all columns, choosing the smallest ``doc_id``."""
    canonical = _cluster_documents(docs, search, width, BLOCK_VOLUME).filter(
        "row_key = keeper"
    )
    keyed_docs = docs.select(row_struct(), _row_key())
    matched = skew_join(
        keyed_docs,
        canonical.select("row_key").distinct(),
        ["row_key"],
        "inner",
        like=canonical,
    )
    return matched.dropDuplicates(["row_key"]).select("row.*")


def _row_key() -> Column:
    """Build a join key for a row that works even if ``doc_id`` is null or not unique."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), sanitize_utf8("text")).alias(
        "row_key"
    )


def _cluster_documents(
    docs: DataFrame, search: ChosenPath, width: int, block_volume: int
) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("bigint"), _row_key(), sanitize_utf8("text").alias("text")
    )
    schema = f"doc_id bigint, row_key bigint, node bigint, shingles bigint, {EMBEDDING_SCHEMA}"
    with Workspace() as workspace:
        sketches = workspace.store(
            texts.mapInArrow(partial(_sketch_batches, width), schema)
        )
        node_aggs = named(
            copies="count(*)",
            first="min(struct(doc_id IS NULL AS nameless, doc_id, row_key))",
            **{
                name: f"any_value({name})" for name in ("shingles", "signature", "bits")
            },
        )
        distinct_sets = workspace.store(sketches.groupBy("node").agg(*node_aggs))
        components = connected_components(
            search.candidate_edges(distinct_sets.filter("shingles > 0"))
        )
        columns = ("first.row_key", "label AS hood", "node", "copies", "shingles")
        candidates = workspace.store(
            distinct_sets.join(components, "node").selectExpr(*columns)
        )
        members = apply_bloom_filter(texts.drop("doc_id"), candidates, "row_key")
        members = skew_join(members, candidates, ["row_key"], "inner", like=sketches)
        members = workspace.store(members.dropDuplicates(["row_key"]).drop("row_key"))
        links = workspace.store(
            _compute_exact_links(
                members, search.threshold, width, block_volume, workspace
            )
        )

        labels = connected_components(links.selectExpr("node AS src", "root AS dst"))
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = workspace.store(
            distinct_sets.join(labels, "node", "left")
            .join(link_counts, "node", "left")
            .selectExpr(
                "node",
                "copies",
                "first",
                "coalesce(label, node) AS label",
                "coalesce(links, 0) + copies - 1 AS n_links",
            )
        )
        cluster_aggs = named(
            class_id="min(first).doc_id",
            keeper="min(first).row_key",
            class_size="sum(copies)",
        )
        clusters = skew_join(
            nodes, nodes.groupBy("label").agg(*cluster_aggs), ["label"], "inner"
        )
        assignments = clusters.select(
            "node", "class_id", "keeper", "class_size", "n_links"
        )
        return materialize(
            skew_join(
                sketches.select("doc_id", "row_key", "node"), assignments, ["node"]
            )
        )


def _compute_exact_links(
    members: DataFrame,
    threshold: float,
    width: int,
    block_volume: int,
    workspace: Workspace,
) -> DataFrame:
    """Verify candidates, returning ``node``, a connected ``root`` and a partial ``links`` count."""
    num_partitions = get_shuffle_partitions(members.sparkSession)
    members = members.withColumn(
        "share", (F.col("shingles") + VOLUME_PER_SET) / block_volume
    )
    members = workspace.store(_with_core(members, threshold, width, workspace))
    component_aggs = named(
        rim_blocks="ceil(sum(IF(core, 0, share)))",
        core_blocks="ceil(sum(IF(core, share, 0)))",
        core_copies="sum(IF(core, copies, 0))",
        core_root="min(IF(core, node, NULL))",
    )
    members = skew_join(
        members,
        workspace.store(members.groupBy("hood").agg(*component_aggs)),
        ["hood"],
        "inner",
    )
    core_links = members.filter("core").selectExpr(
        "node", "core_root", "core_copies - copies"
    )

    block_expr = (
        "IF(core, rim_blocks + pmod(node, core_blocks), pmod(node, rim_blocks))"
    )
    partner_expr = "explode(sequence(0, rim_blocks - 1 + IF(core, 0, core_blocks)))"
    tiles = (
        members.filter("rim_blocks > 0")
        .selectExpr(
            "hood",
            "node",
            "copies",
            "text",
            f"{block_expr} AS block",
            f"{partner_expr} AS partner",
        )
        .withColumn("tile", F.expr("sort_array(array(block, partner))"))
        .repartition(num_partitions, "hood", "tile")
        .groupBy("hood", "tile")
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold, width)

    return tiles.applyInArrow(compare, "node bigint, root bigint, links bigint").union(
        core_links
    )


def _with_core(
    members: DataFrame, threshold: float, width: int, workspace: Workspace
) -> DataFrame:
    """Flag the ``core`` members of each candidate component that spans more than one block."""
    block_counts = (
        members.groupBy("hood")
        .agg(F.expr("ceil(sum(share)) AS blocks"))
        .filter("blocks > 1")
    )
    joined = skew_join(members, workspace.store(block_counts), ["hood"])
    large = joined.filter("blocks IS NOT NULL").withColumn(
        "block", F.pmod("node", "blocks")
    )

    def compute_centroid(sample: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            np.concatenate(_build_shingle_sets(sample, width)), return_counts=True
        )
        centroid = pa.array([hashes[2 * counts > len(sample)].tobytes()])
        return (
            sample.select(["hood", "blocks"])
            .slice(0, 1)
            .append_column("centre", centroid)
        )

    def flag_core(block: pa.Table, centroids: pa.Table) -> pa.Table:
        centroid = np.frombuffer(b"".join(centroids["centre"].to_pylist()), np.uint64)
        sets = _build_shingle_sets(block, width)
        overlap = np.array(
            [
                len(np.intersect1d(hashes, centroid, assume_unique=True))
                for hashes in sets
            ]
        )
        union = block["shingles"].to_numpy() + len(centroid) - overlap
        return block.append_column(
            "core", pa.array(2 * overlap > (1 + threshold) * union)
        )

    # Results are exact for any centroid, and sampling one block gives a near-maximal core.
    centroids = (
        large.filter("block = 0")
        .groupBy("hood")
        .applyInArrow(compute_centroid, "hood bigint, blocks bigint, centre binary")
        .selectExpr("hood", "explode(sequence(0, blocks - 1)) AS block", "centre")
    )
    blocks = large.groupBy("hood", "block").cogroup(
        workspace.store(centroids).groupBy("hood", "block")
    )
    flagged = blocks.applyInArrow(
        flag_core, f"{large.schema.toDDL()}, core boolean"
    ).drop("block")
    small = joined.filter("blocks IS NULL").withColumn("core", F.lit(False))
    return small.unionByName(flagged).drop("blocks")


def _sketch_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], width)
        nodes = np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(
            np.int64
        )
        columns = {
            "node": nodes,
            "shingles": np.fromiter(map(len, sets), np.int64),
            **embed(sets),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "row_key": batch["row_key"], **columns}
        )


def _build_shingle_sets(table: pa.Table, width: int) -> list[np.ndarray]:
    texts = table["text"].combine_chunks()
    return [
        hashes
        for row_slice in iter_text_slices(texts)
        for hashes in shingle_sets(texts[row_slice], width)
    ]


def _compare_tile(tile: pa.Table, threshold: float, width: int) -> pa.Table:
    """Compute link counts and spanning edges between a tile's two blocks, or within one block."""
    sets = _build_shingle_sets(tile, width)
    copies = tile["copies"].to_numpy()
    block = tile["block"].to_numpy()
    partner = tile["partner"].to_numpy()
    left = np.flatnonzero(block <= partner)
    right = np.flatnonzero(block >= partner)
    sizes = np.fromiter(map(len, sets), np.int64)
    overlap = _count_intersections(sets, left, right)
    is_linked = (
        overlap / (sizes[left, None] + sizes[None, right] - overlap) >= threshold
    )
    rows, columns = np.nonzero(
        np.triu(is_linked, 1) if block[0] == partner[0] else is_linked
    )
    src, dst = left[rows], right[columns]
    link_counts = np.bincount(src, copies[dst], len(sets)) + np.bincount(
        dst, copies[src], len(sets)
    )
    roots = tile["node"].take(local_connected_components(len(sets), src, dst))
    result = pa.table(
        {"node": tile["node"], "root": roots, "links": link_counts.astype(np.int64)}
    )
    return result.filter(link_counts > 0)


def _count_intersections(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes for the sets indexed by ``left`` and ``right``.

    Shingles that occur in only one set are skipped, so self-intersections may be undercounted.
    """
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    hashes = hashes[order]
    set_indices = offsets_to_parent_indices(lengths_to_offsets([len(s) for s in sets]))[
        order
    ]
    shared_hashes = distinct(hashes[1:][hashes[1:] == hashes[:-1]])
    overlap = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_hashes), SHINGLES_PER_PRODUCT):
        chunk = shared_hashes[start : start + SHINGLES_PER_PRODUCT]
        span = slice(
            np.searchsorted(hashes, chunk[0]),
            np.searchsorted(hashes, chunk[-1], "right"),
        )
        columns = np.searchsorted(chunk, hashes[span])
        in_chunk = chunk[columns] == hashes[span]
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[set_indices[span][in_chunk], columns[in_chunk]] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap
