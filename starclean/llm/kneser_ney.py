"""Interpolated, modified Kneser-Ney word n-gram model, trained on a whole corpus.

Estimation follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Words are hashed into 2^20 slots, so an n-gram is a 64-bit code with its first
word in the highest bits, and a context has at most 2^20 continuations.

Probabilities and back-off weights are combined into one weight per n-gram (Heafield, Koehn and
Lavie, "Language Model Rest Costs and Space-Efficient Storage", 2012): the log probability of a text
is the sum of its n-gram weights. Each weight can therefore be looked up on a different executor.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from starclean.llm.arrays import (
    GOLDEN_GAMMA,
    run_offsets,
    find_equal_runs,
    search_sorted_keys,
    run_indices,
    run_sums,
    concat_ranges,
)
from starclean.llm.shards import (
    Batches,
    Columns,
    Shards,
    add_up,
    map_to_rows,
    chunks,
    collect_sums,
    count_keys,
    in_key_order,
    merged,
    map_to_packed_table,
    plan_shards,
    split_join_sides,
)
from starclean.llm.texts import CASE_SENSITIVE_TABLE, as_bytes, hash_words, iter_slices
from starclean.runtime.scratch import ScratchWorkspace, store

_BITS = 20
_SLOTS = 1 << _BITS
# Slot 0 means no word; slots 1 and 2 are the start and end tokens.
_START, _END, _FIRST_WORD = 1, 2, 3
# Multiplying by an odd constant hashes codes uniformly; its modular inverse recovers the codes.
_UNHASH = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
# Weights are fixed-point integers, so their sum does not depend on partitioning.
_UNITS_PER_NAT = 4096
# Fallback discounts for counts of 1, 2 and 3+ if a corpus is too small or atypical to estimate them.
_USUAL_DISCOUNTS = (0.5, 1.0, 1.5)


class _HeadWeights(NamedTuple):
    """Weights broadcast to every task, covering all unigrams and the most frequent n-grams."""

    word_weights: np.ndarray
    word_back_offs: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class NgramModel:
    """Weights in sorted hash arrays: a broadcast ``head`` and a sharded ``tail`` with the rest."""

    order: int
    shards: Shards
    head: Broadcast
    tail: DataFrame


def train(
    docs: DataFrame, order: int = 2, min_count: int = 2, head_size: int = 4_000_000
) -> NgramModel:
    """Count the n-grams in ``text`` and estimate a model of ``order`` 2 or 3.

    Tokenization is case-sensitive, a run of punctuation is one token, and null text is treated as
    empty. An n-gram counted fewer than ``min_count`` times is pruned and backs off to the lower
    order, so by default a text is not scored by n-grams that occur nowhere else. The broadcast head
    holds at most ``head_size`` n-grams; this limit does not affect scores.
    """
    if order not in (2, 3):
        raise ValueError("The order must be 2 or 3.")
    shards = plan_shards(docs)
    sc = docs.sparkSession.sparkContext
    with ScratchWorkspace() as workspace:
        highest_order_counts = shards.sum_by_key(
            docs.select("text"), partial(_count_ngrams, order)
        )
        counts = {order: workspace.store(highest_order_counts)}
        for size in range(order - 1, 0, -1):
            counts[size] = workspace.store(
                shards.sum_by_key(counts[size + 1], _count_continuations)
            )
        unigram_probs, num_tokens = _unigram_probabilities(counts.pop(1))
        weights = store(
            _estimate_weights(shards, counts, sc.broadcast(unigram_probs), min_count)
        )

    # Higher-order occurrences, as n-grams and as contexts, total (2 * order - 3) per token.
    min_head_frequency = (2 * order - 3) * num_tokens // head_size + 1
    hashes, values = collect_sums(
        map_to_packed_table(
            weights, partial(_select_head_or_tail, min_head_frequency, True)
        )
    )
    is_unigram = _is_unigram(hashes)
    back_offs = np.zeros(_SLOTS, np.int32)
    back_offs[_word_slot_at(hashes[is_unigram] * _UNHASH, 0)] = values[is_unigram]
    word_weights = _to_fixed_point(np.log(unigram_probs)).astype(np.int32)
    head = _HeadWeights(
        word_weights,
        back_offs,
        hashes[~is_unigram],
        values[~is_unigram].astype(np.int32),
    )
    tail = shards.address(
        weights, partial(_select_head_or_tail, min_head_frequency, False)
    )
    return NgramModel(order, shards, sc.broadcast(tuple(head)), tail)


def log_probabilities(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return the natural ``log_probability`` of each distinct text, keyed by ``text_key``.

    ``text_key`` is the text's ``xxhash64``. ``word_log_probability`` uses only the unigram model.

    Frequent n-grams are looked up map-side to avoid shard skew. The rest are sent to their shards,
    which return only per-text sums. The text itself is never shuffled.
    """
    texts = docs.select(xxhash64("text").alias("text_key"), "text")
    lookups = model.shards.address(
        texts, partial(_emit_weight_lookups, model.order, model.head)
    )
    partial_sums = model.shards.send(
        model.shards.meet(model.tail, lookups), _resolve_weight_lookups
    )
    return map_to_rows(
        partial_sums, merged, "text_key", "weight", "word_weight", "copies"
    ).selectExpr(
        "text_key",
        f"(weight DIV copies) / {_UNITS_PER_NAT} AS log_probability",
        f"(word_weight DIV copies) / {_UNITS_PER_NAT} AS word_log_probability",
    )


def word_slots(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to slots. The model cannot distinguish words whose slots collide."""
    return ((hashes >> 32) * (_SLOTS - _FIRST_WORD) >> 32) + _FIRST_WORD


def _bit_offset(position: int) -> int:
    return 64 - _BITS * (position + 1)


def _word_slot_at(codes: np.ndarray, position: int) -> np.ndarray:
    return (codes >> _bit_offset(position) & _SLOTS - 1).astype(np.int32)


def _context_codes(codes: np.ndarray, size: int) -> np.ndarray:
    return codes >> _bit_offset(size - 2) << _bit_offset(size - 2)


def _is_unigram(hashes: np.ndarray) -> np.ndarray:
    return hashes << _BITS == 0


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats * _UNITS_PER_NAT).astype(np.int64)


def _padded_word_slots(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word slots, padded with start and end tokens, and its padded length."""
    hashes, counts = hash_words(texts, CASE_SENSITIVE_TABLE, split_punctuation=True)
    offsets = run_offsets(counts + order)
    slots = np.full(offsets[-1], _START, np.uint64)
    slots[concat_ranges(offsets[:-1] + order - 1, counts)] = word_slots(hashes)
    slots[offsets[1:] - 1] = _END
    return slots, counts + order


def _hash_ngrams(
    slots: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of the given size and the n-gram count per text."""
    counts = lengths - size + 1
    starts = concat_ranges(run_offsets(lengths)[:-1], counts)
    return (
        sum(
            slots[position:][starts] << _bit_offset(position)
            for position in range(size)
        )
        * GOLDEN_GAMMA,
        counts,
    )


def _count_ngrams(order: int, batches: Batches) -> Iterator[Columns]:
    """Yield (hash, count) for the highest-order n-grams.

    An n-gram's first count column is its Kneser-Ney count and its last is its raw frequency. These
    are equal at the highest order, so only one column is shuffled and stored.
    """
    for batch in batches:
        for batch_slice in iter_slices(batch["text"]):
            slots, lengths = _padded_word_slots(
                as_bytes(batch["text"][batch_slice]), order
            )
            yield count_keys(_hash_ngrams(slots, lengths, order)[0])


def _count_continuations(batches: Batches) -> Iterator[Columns]:
    """Yield (n-1)-gram records that sum to continuation counts (distinct preceding words)."""
    for hashes, *_, frequencies in chunks(batches):
        yield hashes << _BITS, np.ones_like(frequencies), frequencies


def _estimate_discounts(ngrams_by_count: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the count-of-counts histogram."""
    n, counts = ngrams_by_count, np.arange(1, 4)
    if n[1:5].all():
        estimates = counts - (counts + 1) * (n[1] / (n[1] + 2 * n[2])) * n[2:5] / n[1:4]
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *_USUAL_DISCOUNTS])


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)


def _estimate_table_discounts(table: DataFrame) -> np.ndarray:
    def emit_histograms(batches: Batches) -> Iterator[Columns]:
        return (
            (np.arange(6), _count_of_counts(counts))
            for _, counts, *_ in chunks(batches)
        )

    totals = (
        map_to_rows(table, emit_histograms, "count", "ngrams")
        .groupBy("count")
        .sum("ngrams")
        .collect()
    )
    return _estimate_discounts(
        np.array([dict(totals).get(count, 0) for count in range(6)])
    )


def _unigram_probabilities(table: DataFrame) -> tuple[np.ndarray, int]:
    """Return the unigram probabilities, indexed by slot, and the corpus token count."""

    def emit_counts_and_total(batches: Batches) -> Iterator[Columns]:
        for hashes, counts, frequencies in chunks(batches):
            yield np.append(np.uint64(0), hashes), np.append(frequencies.sum(), counts)

    hashes, values = collect_sums(map_to_packed_table(table, emit_counts_and_total))
    counts = np.zeros(_SLOTS, np.int64)
    counts[_word_slot_at(hashes * _UNHASH, 0)] = values
    num_tokens, counts = int(counts[0]), counts[_END:]
    applied_discounts = _estimate_discounts(_count_of_counts(counts))[
        np.minimum(counts, 3)
    ]
    mass = (
        counts - applied_discounts + applied_discounts.mean()
        if num_tokens
        else np.ones(len(counts))
    )
    return np.concatenate((np.ones(_END), mass / mass.sum())), num_tokens


def _estimate_weights(
    shards: Shards, counts: Mapping[int, DataFrame], words: Broadcast, min_count: int
) -> DataFrame:
    """Build a packed table of (hash, weight, frequency) from the n-gram counts of each order."""
    order, by_context, term_fns = max(counts), {}, {}
    for size, table in counts.items():
        merge_threshold = min_count if size == order else 0
        by_context[size] = shards.send(
            table, partial(_key_by_context, size, merge_threshold)
        )
        term_fns[size] = partial(
            _compute_interpolation_terms,
            size,
            order,
            _estimate_table_discounts(table),
            min_count,
        )
    if order == 2:
        # Bigrams back off to the broadcast unigrams, and no bigram is also a context,
        # so each weight can be computed entirely within its context's shard.
        bigram_term_fn = term_fns[2]
        return map_to_packed_table(
            by_context[2],
            lambda batches: _compute_weights(words, bigram_term_fn(batches)),
        )
    sharded_terms = (
        shards.address(by_context[size], term_fns[size]) for size in counts
    )
    by_suffix = reduce(DataFrame.union, sharded_terms).repartitionById(
        shards.count, "shard"
    )
    return shards.sum_by_key(
        by_suffix,
        lambda batches: _compute_weights(words, merged(batches, in_key_order)),
    )


def _key_by_context(
    size: int, merge_threshold: int, batches: Batches
) -> Iterator[Columns]:
    """Yield (context, last word, count columns) for each n-gram.

    N-grams with a count below ``merge_threshold`` get no weight and only contribute to context
    totals, so they are pre-aggregated into one record per context, without a last word.
    """
    for hashes, *count_columns in chunks(batches):
        codes = hashes * _UNHASH
        codes = np.where(
            count_columns[0] < merge_threshold, _context_codes(codes, size), codes
        )
        codes, *count_columns = add_up(codes, *count_columns)
        yield _context_codes(codes, size) * GOLDEN_GAMMA, _word_slot_at(
            codes, size - 1
        ), *count_columns


def _compute_interpolation_terms(
    size: int, order: int, discounts: np.ndarray, min_count: int, batches: Batches
) -> Iterator[Columns]:
    """Yield (suffix, code, size, discounted probability, back-off weight, frequency) records.

    Records cover both n-grams and contexts, with contexts marked by size 0. An n-gram is keyed by
    its last two words to co-locate it with the n-gram it backs off to.
    """
    for contexts, last_words, *count_columns in merged(batches, in_key_order):
        counts = count_columns[0]
        frequencies = count_columns[-1]
        starts, run_lengths = find_equal_runs(contexts)
        is_rare = (counts < min_count) | (last_words == 0)
        applied_discounts = np.where(is_rare, counts, discounts[np.minimum(counts, 3)])
        totals = np.add.reduceat(counts, starts)
        back_offs = (np.add.reduceat(applied_discounts, starts) / totals).astype(
            np.float32
        )
        yield (
            contexts[starts],
            (contexts[starts] * _UNHASH).view(np.int64),
            np.zeros(len(starts), np.int8),
            np.zeros_like(back_offs),
            back_offs,
            np.add.reduceat(frequencies, starts),
        )
        retained_idx = np.flatnonzero(~is_rare | (size < order))
        context_idx = run_indices(run_lengths)[retained_idx]
        codes = contexts[retained_idx] * _UNHASH | last_words[retained_idx].astype(
            np.uint64
        ) << _bit_offset(size - 1)
        yield (
            (codes << _BITS * (size - 2)) * GOLDEN_GAMMA,
            codes.view(np.int64),
            np.full(len(retained_idx), size, np.int8),
            (
                (counts[retained_idx] - applied_discounts[retained_idx])
                / totals[context_idx]
            ).astype(np.float32),
            back_offs[context_idx],
            frequencies[retained_idx],
        )


def _compute_weights(words: Broadcast, terms: Iterable[Columns]) -> Iterator[Columns]:
    """Compute log weights: the back-off for contexts, and the gain over backing off for n-grams."""
    for suffixes, codes, sizes, discounted_probs, back_offs, frequencies in terms:
        lower_order_probs = words.value[_word_slot_at(suffixes * _UNHASH, 1)]
        is_bigram, is_trigram = sizes == 2, sizes == 3
        bigram_probs = (
            discounted_probs[is_bigram]
            + back_offs[is_bigram] * lower_order_probs[is_bigram]
        )
        lower_order_probs[is_trigram] = bigram_probs[
            np.searchsorted(suffixes[is_bigram], suffixes[is_trigram])
        ]
        weights = np.where(
            sizes == 0,
            np.log(back_offs),
            np.log1p(discounted_probs / (back_offs * lower_order_probs)),
        )
        yield in_key_order(
            codes.view(np.uint64) * GOLDEN_GAMMA, _to_fixed_point(weights), frequencies
        )


def _select_head_or_tail(
    frequent: int, select_head: bool, batches: Batches
) -> Iterator[Columns]:
    for hashes, weights, frequencies in chunks(batches):
        mask = (_is_unigram(hashes) | (frequencies >= frequent)) == select_head
        yield hashes[mask], weights[mask]


def _emit_weight_lookups(
    order: int, head_broadcast: Broadcast, batches: Batches
) -> Iterator[Columns]:
    """Yield (hash, text key, weight, word weight, row count) per text and per non-head n-gram."""
    for batch in batches:
        head = _HeadWeights(*head_broadcast.value)
        for batch_slice in iter_slices(batch["text"]):
            text_keys = batch["text_key"][batch_slice].to_numpy().view(np.uint64)
            slots, lengths = _padded_word_slots(
                as_bytes(batch["text"][batch_slice]), order
            )
            unigram_sums = run_sums(head.word_weights[slots], lengths)
            head_sums = unigram_sums + run_sums(head.word_back_offs[slots], lengths)
            head_sums -= (order - 2) * head.word_back_offs[_START]
            for size in range(2, order + 1):
                hashes, counts = _hash_ngrams(slots, lengths, size)
                hashes, text_idx = in_key_order(hashes, run_indices(counts))
                found, positions = search_sorted_keys(head.hashes, hashes)
                np.add.at(
                    head_sums, text_idx[found], head.weights[positions].astype(np.int64)
                )
                zeros = np.zeros(len(hashes) - len(positions), np.int64)
                yield hashes[~found], text_keys[text_idx[~found]], zeros, zeros, zeros
            # N-gram hashes are always even, so these records pass through a shard unmatched.
            yield text_keys | 1, text_keys, head_sums, unigram_sums, np.ones_like(
                head_sums
            )


def _resolve_weight_lookups(batches: Batches) -> Iterator[Columns]:
    tail, lookups = split_join_sides(batches)
    tail_chunks = list(merged(tail))
    for hashes, text_keys, weight_sums, unigram_sums, row_counts in chunks(lookups):
        for tail_hashes, weights in tail_chunks:
            found, positions = search_sorted_keys(tail_hashes, hashes)
            weight_sums[found] += weights[positions]
        is_nonzero = (weight_sums != 0) | (row_counts != 0)
        yield add_up(
            text_keys[is_nonzero],
            weight_sums[is_nonzero],
            unigram_sums[is_nonzero],
            row_counts[is_nonzero],
        )
