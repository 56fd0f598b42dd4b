"""Exact Jaccard similarity self-join on word shingles, with clustering by connected components.

In a single signature tree over the whole corpus, the bitmaps near the root would be saturated. The
corpus is therefore first split into candidate groups, without losing any similar pair:

1. Identical shingle sets are deduplicated and every shingle is counted. Sets with too many unique
   shingles (found in no other set) cannot match and are pruned. This removes most of a corpus.
2. Two similar sets share one of their rarest shingles (the prefix filter of Chaudhuri, Ganti and
   Kaushik, 2006). A shingle's anchor is the minimum key of the sets containing it, and each set is
   assigned to the candidate groups keyed by the anchors of its rarest shingles.
3. Signature trees find the links (similar pairs) in each candidate group, in tiles of bounded size.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starclean.llm.arrays import (
    run_offsets,
    find_equal_runs,
    mix64,
    run_sums,
    unique_per_run,
    concat_ranges,
)
from starclean.llm.shards import (
    Batches,
    Columns,
    map_to_rows,
    chunks,
    count_keys,
    in_key_order,
    merged,
    to_payload_rows,
    plan_shards,
)
from starclean.llm.signature_tree import Linker, build_tree, build_leaves
from starclean.llm.texts import (
    CASE_FOLDED_TABLE,
    as_bytes,
    hash_windows,
    hash_words,
    make_text_udf,
    iter_slices,
    to_struct_array,
    window_starts,
)
from starclean.operators.components import connected_components
from starclean.runtime.scratch import ScratchWorkspace, store

# Fixed overhead that each set adds to a tile's load, on top of its shingle count.
_LOAD_PER_SET = 512
_LINK_SCHEMA = pa.schema(
    {"node": pa.int64(), "link": pa.int64(), "similarity": pa.float64()}
)


class JaccardJoinResult(NamedTuple):
    """Result of ``jaccard_join``.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles``, ``component_id``, ``set_key``
    (shared by rows with identical shingle sets), and ``text_key``, the ``xxhash64`` of the text.
    ``links`` holds pairs of set keys, ``node`` and ``link``, with their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    tile_load: int = 500_000,
    every_link: bool = False,
) -> JaccardJoinResult:
    """Link (``doc_id``, ``text``) rows whose Jaccard similarity meets the ``percent`` threshold.

    Text is split on ASCII whitespace, and A to Z are lowercased. A shingle set holds the distinct
    sequences of ``width`` words; a shorter text yields a single shingle. ``component_id`` is the
    minimum ``doc_id`` in the connected component. A task compares at most about twice ``tile_load``
    shingles.

    By default, only enough links to connect each component are returned, since a large cluster of
    near-duplicates has too many pairs to list. With ``every_link``, every similar pair of distinct
    sets is returned once, and ``members`` gains ``n_links``: the number of other rows each row is
    linked to, including duplicates.

    A null or blank text has an empty set, has no links and keeps its own id. Repeated rows are
    treated like any other duplicates. Null ``doc_id`` values are skipped when choosing a
    ``component_id``, which is null only if the component has no other id. Other columns are
    ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive, and the percentage from 1 to 100."
        )
    texts = docs.select("doc_id", "text")
    summary = make_text_udf(
        partial(_summarize_shingle_sets, width), "set_key bigint, n_shingles bigint"
    )("text")
    with ScratchWorkspace() as workspace:
        doc_sets = texts.select(
            "doc_id", xxhash64("text").alias("text_key"), summary.alias("set")
        )
        doc_sets = workspace.store(doc_sets.select("doc_id", "text_key", "set.*"))
        sets = workspace.store(
            doc_sets.filter("n_shingles > 0")
            .groupBy("set_key", "n_shingles")
            .agg(F.min("doc_id").alias("first_id"), F.min(_row_key()).alias("row"))
        )
        shingles, candidates = _build_candidate_groups(
            texts, sets, width, percent, workspace
        )
        partitioned = _partition_candidate_groups(candidates, tile_load, workspace)
        if every_link:
            links = _find_all_links(shingles, partitioned, percent)
            components = _compute_components(links)
        else:
            links, components = _find_links_and_components(
                shingles, partitioned, percent, tile_load, workspace
            )

        labelled = workspace.store(
            _with_component_labels(sets.select("set_key", "first_id"), components)
        )
        component_ids = workspace.store(
            labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
        )
        set_components = labelled.join(component_ids, "label").select(
            "set_key", "component_id"
        )
        component_id_col = expr(
            "IF(n_shingles = 0, doc_id, component_id) AS component_id"
        )
        members = doc_sets.join(set_components, "set_key", "left")
        members = members.select(
            "doc_id", "n_shingles", component_id_col, "set_key", "text_key"
        )
        if every_link:
            members = _with_link_counts(workspace.store(members), links)
        return JaccardJoinResult(store(members), links)


def deduplicate_by_component(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` per component: the one with the minimum ``doc_id``."""
    representatives = members.filter("doc_id <=> component_id").select(
        _row_key().alias("row")
    )
    return (
        _deduplicate_rows(docs)
        .join(representatives, "row", "left_semi")
        .select("content.*")
    )


def _row_key(text_key: Column | str = "text_key") -> Column:
    """Build a row's deduplication key, as a single string so one shuffle serves all its uses."""
    return concat_ws(":", "doc_id", text_key)


def _deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Return one ``content`` struct per ``row`` key, dropping duplicates before the shuffle."""
    keyed_docs = docs.select(
        _row_key(xxhash64("text")).alias("row"), struct("*").alias("content")
    )
    row_number = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    return keyed_docs.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _build_candidate_groups(
    texts: DataFrame,
    sets: DataFrame,
    width: int,
    percent: int,
    workspace: ScratchWorkspace,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``shingles`` of each candidate set and its group assignments by ``anchor``."""
    shards = plan_shards(texts)
    postings = shards.send(texts.select("text"), partial(_emit_shingle_postings, width))
    shingle_counts = workspace.store(
        postings.mapInArrow(
            _split_shared_and_unique_shingles, "payload binary, shared boolean"
        )
    )
    by_set = shards.send(shingle_counts.filter("NOT shared"), chunks)
    unique_counts = map_to_rows(by_set, merged, "set_key", "private")
    # Number of shared shingles in a set's prefix, where unique shingles sort first.
    shared_prefix_length = expr(
        f"n_shingles - (n_shingles * {percent} + 99) DIV 100 + 1 - private"
    )
    set_stats = sets.join(unique_counts, "set_key", "left").fillna({"private": 0})
    # These two tables grow with the corpus, so always use a sort-merge join.
    candidate_sets = workspace.store(
        set_stats.withColumn("reach", shared_prefix_length).filter("reach > 0")
    ).hint("merge")

    shingles_col = make_text_udf(partial(_list_shingles, width), "array<bigint>")(
        col("content.text")
    )
    candidate_docs = _deduplicate_rows(texts).join(candidate_sets, "row")
    shingles = workspace.store(
        candidate_docs.select("set_key", shingles_col.alias("shingles"))
    )
    shared_shingles = map_to_rows(
        shingle_counts.filter("shared"), chunks, "shingle", "anchor", "holders"
    )
    set_shingles = shingles.select("set_key", explode("shingles").alias("shingle"))
    set_shingles = set_shingles.join(shared_shingles, "shingle")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("set_key").orderBy("holders", "anchor")
    )
    ranked = (
        set_shingles.groupBy("set_key", "holders", "anchor")
        .count()
        .withColumn("rarer", cumulative_count)
    )
    in_prefix = ranked.join(candidate_sets, "set_key").filter("rarer - count < reach")
    anchors = in_prefix.select("anchor", "set_key", "n_shingles", "private").distinct()
    candidates = workspace.store(anchors)
    workspace.release(shingle_counts)
    return shingles.hint("merge"), candidates


def _required_partition_count(tile_load: int) -> Column:
    return least(ceil(F.sum(col("n_shingles") + _LOAD_PER_SET) / tile_load), count("*"))


def _partition_candidate_groups(
    candidates: DataFrame, tile_load: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Add each group's partition count (``parts``) and ``hub`` set, dropping singleton groups."""
    num_partitions = _required_partition_count(tile_load)
    hub = min_by("set_key", struct("private", "set_key"))
    group_stats = candidates.groupBy("anchor").agg(
        num_partitions.alias("parts"), hub.alias("hub"), count("*")
    )
    group_stats = workspace.store(
        group_stats.filter(col("count(1)") > 1).select("anchor", "parts", "hub")
    )
    return workspace.store(candidates.join(group_stats, "anchor"))


def _find_all_links(
    shingles: DataFrame, partitioned: DataFrame, percent: int
) -> DataFrame:
    """Find all links by joining each partition of a group with itself and every later partition."""
    sets = partitioned.withColumn("label", col("set_key"))
    hashed_ids = _hashed_partition_ids("parts")
    all_ids = _all_partition_ids("parts")
    self_tiles = _assign_tiles(sets, hashed_ids, hashed_ids, stray=False)
    cross_tiles = _assign_tiles(sets, hashed_ids, all_ids, stray=False).union(
        _assign_tiles(sets, all_ids, hashed_ids, stray=True)
    )
    find_links = partial(
        _find_tile_links, shingles=shingles, percent=percent, every_link=True
    )
    links = find_links(self_tiles, across=False).union(
        find_links(cross_tiles.filter("part < other"), across=True)
    )
    return store(links.distinct())


def _with_link_counts(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, counting duplicates without expanding them into pairs."""
    duplicate_counts = members.filter("n_shingles > 0").groupBy("set_key").count()
    directed_links = links.selectExpr(
        "stack(2, node, link, link, node) AS (set_key, partner)"
    )
    neighbour_counts = directed_links.join(
        duplicate_counts.toDF("partner", "count"), "partner"
    ).select("set_key", "count")
    link_counts = (
        duplicate_counts.union(neighbour_counts)
        .groupBy("set_key")
        .agg(expr("sum(count) - 1 AS n_links"))
    )
    with_counts = members.join(link_counts, "set_key", "left").fillna({"n_links": 0})
    return with_counts.select(*members.columns, "n_links")


def _find_links_and_components(
    shingles: DataFrame,
    partitioned: DataFrame,
    percent: int,
    tile_load: int,
    workspace: ScratchWorkspace,
) -> tuple[DataFrame, DataFrame]:
    """Return enough links to form the connected components, along with the components.

    Each partition of a candidate group is first joined with itself and with the ``hub``, the set
    with the fewest unique shingles. This connects a cluster of near-duplicates in one pass. Only
    sets still disconnected from the hub (flagged ``stray``) are then compared with every partition.
    """
    partition_ids = when(
        col("set_key") == col("hub"), _all_partition_ids("parts")
    ).otherwise(_hashed_partition_ids("parts"))
    self_tiles = _assign_tiles(
        partitioned.withColumn("label", col("set_key")),
        partition_ids,
        lit([0]),
        stray=False,
    )
    links = store(_find_tile_links(self_tiles, shingles, percent, across=False))
    components = _compute_components(links)
    split_groups = partitioned.filter("parts > 1")
    if split_groups.isEmpty():
        return links, components

    split_groups = workspace.store(_with_component_labels(split_groups, components))
    hubs = split_groups.filter("set_key = hub").select("anchor", "label")
    disconnected = workspace.store(
        split_groups.join(hubs, ["anchor", "label"], "left_anti")
    )
    num_partitions = _required_partition_count(tile_load).alias("stray_parts")
    partition_counts = workspace.store(
        disconnected.groupBy("anchor").agg(num_partitions)
    )
    disconnected, group_sets = (
        sets.join(partition_counts, "anchor") for sets in (disconnected, split_groups)
    )
    cross_tiles = _assign_tiles(
        disconnected,
        _all_partition_ids("parts"),
        _hashed_partition_ids("stray_parts"),
        stray=True,
    ).union(
        _assign_tiles(
            group_sets,
            _hashed_partition_ids("parts"),
            _all_partition_ids("stray_parts"),
            stray=False,
        )
    )
    links = links.union(
        store(_find_tile_links(cross_tiles, shingles, percent, across=True))
    )
    return links, _compute_components(links)


def _all_partition_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _hashed_partition_ids(count_col: str) -> Column:
    return array(pmod(xxhash64("anchor", "set_key"), count_col))


def _assign_tiles(
    sets: DataFrame, partition_ids: Column, other_partition_ids: Column, stray: bool
) -> DataFrame:
    """Assign each set to one tile of its group per combination of the given partition ids."""
    exploded = sets.withColumn("part", explode(partition_ids)).withColumn(
        "other", explode(other_partition_ids)
    )
    return exploded.select(
        "anchor", "part", "other", "set_key", "label", lit(stray).alias("stray")
    )


def _find_tile_links(
    tiles: DataFrame,
    shingles: DataFrame,
    percent: int,
    across: bool,
    every_link: bool = False,
) -> DataFrame:
    """Find the links in each tile; with ``across``, only between ``stray`` sets and the rest."""

    def find_links(tile: pa.Table) -> pa.Table:
        sets = tile["shingles"].combine_chunks()
        keys = tile["set_key"].to_pylist()
        leaves_by_side = {}
        leaves = build_leaves(
            sets.flatten().to_numpy(), sets.value_lengths().to_numpy()
        )
        for leaf, side in zip(leaves, tile["stray"].to_pylist(), strict=True):
            leaves_by_side.setdefault(side, []).append(leaf)
        trees = [build_tree(side_leaves) for side_leaves in leaves_by_side.values()]
        if across and len(trees) < 2:
            return _LINK_SCHEMA.empty_table()
        matches = Linker(tile["label"].to_pylist(), percent, every_link).links(
            trees[0], trees[-1]
        )
        links = [
            {
                "node": max(keys[a], keys[b]),
                "link": min(keys[a], keys[b]),
                "similarity": similarity,
            }
            for a, b, similarity in matches
        ]
        return pa.Table.from_pylist(links, _LINK_SCHEMA)

    grouped = tiles.join(shingles, "set_key").groupBy("anchor", "part", "other")
    return grouped.applyInArrow(
        find_links, "node bigint, link bigint, similarity double"
    ).distinct()


def _compute_components(links: DataFrame) -> DataFrame:
    """Compute connected components.

    Shuffle joins keep the links on the executors; adaptive execution splits skewed components.
    """

    def shuffle_join(
        rows: DataFrame, table: DataFrame, on: list[str], spread_by: str
    ) -> DataFrame:
        return rows.join(table, on, "left")

    return connected_components(links.select("node", "link"), shuffle_join)


def _with_component_labels(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``label``, the minimum set key in each set's component."""
    joined = sets.join(components.toDF("set_key", "label"), "set_key", "left")
    return joined.withColumn("label", coalesce("label", "set_key"))


def _shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles and their count. Short texts are padded."""
    hashes, word_counts = hash_words(as_bytes(texts), CASE_FOLDED_TABLE)
    lengths = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    padded_words = np.zeros(lengths.sum(), np.uint64)
    padded_words[concat_ranges(run_offsets(lengths)[:-1], word_counts)] = hashes
    starts, window_counts = window_starts(lengths, width)
    return unique_per_run(hash_windows(padded_words, starts, width), window_counts)


def _set_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return mix64(run_sums(shingles, sizes))


def _summarize_shingle_sets(width: int, texts: pa.Array) -> pa.StructArray:
    shingles, sizes = _shingle_sets(width, texts)
    return to_struct_array(
        set_key=_set_keys(shingles, sizes).view(np.int64), n_shingles=sizes
    )


def _list_shingles(width: int, texts: pa.Array) -> pa.ListArray:
    shingles, sizes = _shingle_sets(width, texts)
    return pa.ListArray.from_arrays(run_offsets(sizes), shingles.view(np.int64))


def _emit_shingle_postings(width: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for batch_slice in iter_slices(batch["text"]):
            shingles, sizes = _shingle_sets(width, batch["text"][batch_slice])
            set_keys = np.repeat(_set_keys(shingles, sizes), sizes)
            yield _count_sets_per_shingle(
                shingles, set_keys, np.ones(len(shingles), np.int64)
            )


def _count_sets_per_shingle(*columns: np.ndarray) -> Columns:
    """Aggregate postings into (shingle, minimum set key, set count).

    The count is 1 if and only if a single distinct set contains the shingle. Larger counts may
    include duplicates. This is safe because they only order the shingles, and no order loses a link.
    """
    shingles, set_keys, set_counts = in_key_order(*columns)
    starts, _ = find_equal_runs(shingles)
    min_set_keys = np.minimum.reduceat(set_keys, starts)
    is_shared = min_set_keys != np.maximum.reduceat(set_keys, starts)
    is_shared |= np.maximum.reduceat(set_counts, starts) > 1
    return (
        shingles[starts],
        min_set_keys,
        np.where(is_shared, np.add.reduceat(set_counts, starts), 1),
    )


def _split_shared_and_unique_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield a shard's shared shingles and the number of unique shingles per set."""
    for shingles, set_keys, set_counts in merged(batches, _count_sets_per_shingle):
        is_shared = set_counts > 1
        yield from to_payload_rows(
            shingles[is_shared], set_keys[is_shared], set_counts[is_shared], shared=True
        )
        yield from to_payload_rows(*count_keys(set_keys[~is_shared]), shared=False)
