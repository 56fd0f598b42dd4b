"""I-Match fingerprints with randomized lexicons.

A text's signature is the hash of its sorted distinct terms that are neither too common nor too rare
in the corpus. Changing one term changes the signature, so a fingerprint holds signatures for many
random subsets of that lexicon (Kolcz, Chowdhury and Alspector, "Improved Robustness of
Signature-Based Near-Replica Detection via Lexicon Randomization", 2004). Long or heavily edited
texts match only on sparse subsets, so each of the ``NUM_DRAWS`` independent draws samples one
subset at each of several sampling rates.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_overlap,
    col,
    split,
    when,
    zip_with,
)

from starclean.llm.arrays import GOLDEN_GAMMA, mix64, run_sums, unique_per_run
from starclean.llm.shards import (
    Batches,
    Columns,
    collect_sums,
    count_keys,
    merged,
    map_to_packed_table,
    plan_shards,
)
from starclean.llm.texts import (
    TERMS_TABLE,
    as_bytes,
    hash_words,
    make_text_udf,
    iter_slices,
)
from starclean.runtime.scratch import ScratchWorkspace

NUM_DRAWS = 16
# The fraction of the lexicon sampled for each subset of a draw. Each is nested in the previous one.
SUBSET_FRACTIONS = tuple(2 / 3 / 4**level for level in range(6))
# Texts with fewer lexicon terms than this fall back to using all their terms.
MIN_TERMS = 5

# The lexicon is a bitmap indexed by the high bits of each term hash: 8 MB for any corpus. With a
# million terms in the IDF range, the false positive rate is 1.5 percent.
_SLOT_BITS = 26


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(100_000)
) -> Broadcast:
    """Broadcast a bitmap of the terms whose inverse document frequency in ``docs`` is within range.

    The defaults select terms that occur in 0.001% to 10% of the rows. Terms that occur in only one
    row are always excluded. A term is a run of ASCII letters (case-insensitive), digits and
    non-ASCII characters. Null texts and duplicate rows count as documents.
    """
    num_docs = docs.count()

    def select_lexicon_slots(batches: Batches) -> Iterator[Columns]:
        for terms, doc_freqs in merged(batches):
            idf = np.log(num_docs / doc_freqs)
            yield count_keys(
                _bitmap_slots(
                    terms[(min_idf <= idf) & (idf <= max_idf) & (doc_freqs > 1)]
                )
            )

    term_counts = plan_shards(docs).send(docs.select("text"), _document_frequencies)
    with ScratchWorkspace() as workspace:
        slots, _ = collect_sums(
            workspace.store(map_to_packed_table(term_counts, select_lexicon_slots))
        )
    bitmap = np.zeros(1 << _SLOT_BITS - 3, np.uint8)
    np.bitwise_or.at(bitmap, slots >> 3, _bit_masks(slots))
    return docs.sparkSession.sparkContext.broadcast(bitmap)


def fingerprint(text: Column, lexicon: Broadcast) -> Column:
    """Fingerprint the full text as space-separated draws of hyphen-separated signatures.

    A subset containing none of the text's terms produces no signature. Texts with the same terms
    share a fingerprint, as do all texts without terms, including nulls.
    """
    return make_text_udf(partial(_compute_fingerprints, lexicon), "string")(text)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Set ``fingerprint`` using a lexicon built from ``docs``, keeping rows and other columns."""
    return docs.withColumn("fingerprint", fingerprint(col("text"), build_lexicon(docs)))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of draws in which two fingerprints share a signature, or 1 if identical.

    This increases with, but somewhat underestimates, the Jaccard similarity of their lexicon terms.
    """

    def shares_signature(draw_a: Column, draw_b: Column) -> Column:
        return (draw_a != "") & arrays_overlap(split(draw_a, "-"), split(draw_b, "-"))

    matches = zip_with(split(left, " "), split(right, " "), shares_signature)
    return when(left == right, 1.0).otherwise(
        F.size(array_remove(matches, False)) / NUM_DRAWS
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return unique_per_run(*hash_words(as_bytes(texts), TERMS_TABLE))


def _document_frequencies(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        terms = [
            _distinct_terms(batch["text"][rows])[0]
            for rows in iter_slices(batch["text"])
        ]
        yield count_keys(np.concatenate(terms))


def _bitmap_slots(terms: np.ndarray) -> np.ndarray:
    return terms >> 64 - _SLOT_BITS


def _bit_masks(slots: np.ndarray) -> np.ndarray:
    return np.uint8(1) << (slots & 7).astype(np.uint8)


def _compute_fingerprints(lexicon: Broadcast, texts: pa.Array) -> pa.Array:
    terms, counts = _distinct_terms(texts)
    slots = _bitmap_slots(terms)
    term_mask = lexicon.value[slots >> 3] & _bit_masks(slots) != 0
    term_mask |= np.repeat(run_sums(term_mask, counts) < MIN_TERMS, counts)
    terms, counts = terms[term_mask], run_sums(term_mask, counts)
    seeds = mix64(np.arange(1, NUM_DRAWS + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    draws = [_compute_signatures(mix64(terms ^ seed), counts) for seed in seeds]
    return pa.array(map(" ".join, zip(*draws, strict=True)), pa.string())


def _compute_signatures(hashes: np.ndarray, counts: np.ndarray) -> list[str]:
    """Compute each text's signatures for one draw from that draw's seeded term hashes."""
    signatures = np.empty((len(counts), len(SUBSET_FRACTIONS)), ">u4")
    signature_counts = np.zeros(len(counts), np.int64)
    for level, fraction in enumerate(SUBSET_FRACTIONS):
        sample_mask = hashes < int(fraction * 2**64)
        hashes = hashes[sample_mask]
        counts = run_sums(sample_mask, counts)
        signatures[:, level] = mix64(run_sums(hashes, counts) + level) >> 32
        signature_counts += counts > 0
    rows = zip(signatures, signature_counts.tolist(), strict=True)
    return [row[:size].tobytes().hex("-", 4) for row, size in rows]
