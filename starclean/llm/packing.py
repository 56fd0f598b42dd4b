"""Best-fit bin packing of documents into training sequences of several allowed lengths.

Only documents that exceed the maximum sequence length are split (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). The pieces are hash-partitioned into pools of a few thousand.
Each pool follows the corpus's length distribution, so it packs about as tightly as the full corpus.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    lit,
    pmod,
    rpad,
    struct,
    transform,
    unhex,
    xxhash64,
)

from starclean.llm.bpe import ID_TYPE
from starclean.runtime.scratch import store

# Training cost of one sequence of each allowed length, in tokens: a fixed overhead, the tokens
# themselves, and an attention term that is quadratic in the length.
SEQUENCE_COSTS = {
    size: 256 + size + size**2 / 65_536 for size in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENT_SCHEMA = """
    doc_id bigint, first_token bigint, n_tokens bigint,
    sequence_id bigint, capacity bigint, offset bigint
"""


class Placement(NamedTuple):
    """A packing result: the bin index and offset of each piece, and the capacity of each bin."""

    bins: list[int]
    offsets: list[int]
    capacities: list[int]


def pack_documents(
    lengths_df: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Pack all tokens of (``doc_id``, ``n_tokens``) rows into sequences of the lengths in ``costs``.

    Each output row assigns ``n_tokens`` tokens of a document, starting at ``first_token``, to
    ``offset`` in the sequence ``sequence_id`` of length ``capacity``. Sequence IDs are unique but
    not consecutive. The output depends only on the input rows: length ties are broken by ``doc_id``.

    Rows without a positive ``n_tokens`` are skipped. Rows with a null or duplicate ``doc_id`` are
    each packed. Other columns are ignored, and empty input returns no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Give one or more positive sequence lengths.")
    costs, max_length = dict(costs), max(costs)
    pieces_df = store(
        lengths_df.selectExpr("bigint(doc_id) AS doc_id", "bigint(n_tokens) AS total")
        .filter("total > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, total - 1, {max_length}L)) AS first_token"
        )
        .selectExpr(
            "doc_id",
            "first_token",
            f"least(total - first_token, {max_length}) AS n_tokens",
        )
    )
    pool_id = pmod(
        xxhash64(*pieces_df.columns), lit(pieces_df.count() // pool_pieces + 1)
    )

    def pack_pool(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("first_token", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        bins, offsets, capacities = map(
            np.array, best_fit_decreasing(table["n_tokens"].to_pylist(), costs)
        )
        placement_columns = {
            "sequence_id": (table["pool"][0].as_py() << 32) + bins,
            "capacity": capacities[bins],
            "offset": offsets,
        }
        input_columns = {
            name: table[name] for name in ("doc_id", "first_token", "n_tokens")
        }
        return pa.table(input_columns | placement_columns)

    return (
        pieces_df.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    )


def best_fit_decreasing(sizes: Sequence[int], costs: Mapping[int, float]) -> Placement:
    """Assign pieces, given longest first, to the tightest-fitting open bin of any capacity.

    If no bin has space, open one with the capacity that minimizes the estimated cost of all
    remaining tokens. Finally, shrink each bin to the cheapest capacity that fits its contents.
    """
    open_bins: list[tuple[int, int]] = []
    loads, bins, offsets = [], [], []
    remaining_tokens, min_unit_cost = sum(sizes), min(
        cost / capacity for capacity, cost in costs.items()
    )

    def estimate_cost(capacity: int) -> float:
        overflow = remaining_tokens - capacity
        return costs[capacity] + (overflow > 0) * max(
            min(costs.values()), overflow * min_unit_cost
        )

    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            candidates = sorted(capacity for capacity in costs if capacity >= size)
            free_space = min(candidates, key=estimate_cost)
            bin_idx = len(loads)
            loads.append(0)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
        bins.append(bin_idx)
        offsets.append(loads[bin_idx])
        loads[bin_idx] += size
        remaining_tokens -= size
    capacities = [
        min((cost, c) for c, cost in costs.items() if c >= load)[1] for load in loads
    ]
    return Placement(bins, offsets, capacities)


def build_packed_sequences(
    placements_df: DataFrame, encoded_df: DataFrame, pad_id: int
) -> DataFrame:
    """Build the packed sequences, with padded token ``ids`` and the start ``offsets`` of each piece.

    ``encoded_df`` holds the ``ids`` for each packed ``doc_id``, which must be unique and non-null.
    """
    id_bytes = ID_TYPE.itemsize
    max_length = placements_df.agg(F.max("n_tokens")).first()[0] or 1
    # Split documents before the join to avoid copying a long document once per piece.
    starts_expr = f"sequence(0L, octet_length(ids) DIV {id_bytes} - 1, {max_length}L)"
    piece_expr = f"struct(at AS first_token, substring(ids, at * {id_bytes} + 1, {max_length * id_bytes}) AS ids)"
    pieces_df = encoded_df.filter("octet_length(ids) > 0").selectExpr(
        "doc_id", f"inline(transform({starts_expr}, at -> {piece_expr}))"
    )
    sorted_parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    grouped = placements_df.join(pieces_df, ["doc_id", "first_token"]).groupBy(
        "sequence_id", "capacity"
    )
    ids_hex = array_join(transform("parts.ids", lambda ids: F.hex(ids)), "")
    pad_hex = lit(pad_id.to_bytes(id_bytes, "little").hex())
    padded_ids = unhex(
        rpad(ids_hex, (col("capacity") * 2 * id_bytes).cast("int"), pad_hex)
    )
    return grouped.agg(sorted_parts).select(
        "sequence_id",
        "capacity",
        padded_ids.alias("ids"),
        col("parts.offset").alias("offsets"),
    )
