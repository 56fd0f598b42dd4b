"""Language identification by cross-parsing.

A text is greedily split into the longest phrases that occur in a language's reference text. The
phrase count estimates the cross entropy between the two (Ziv and Merhav, "A Measure of Relative
Entropy between Individual Sequences with Application to Universal Classification", 1993), so the
language with the fewest phrases is predicted. A suffix automaton finds them in one step per byte.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    right,
    struct,
    xxhash64,
)

from starclean.llm.arrays import run_sums
from starclean.llm.texts import LETTERS_TABLE, as_bytes, make_text_udf, to_struct_array

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"

# Parsing is vectorized over chunks of this many bytes; phrases never cross chunk boundaries.
CHUNK_BYTES = 256
_EXCERPT_CHARS = 8192
# One automaton transition. The initial state is 0.
_EDGE_DTYPE = np.dtype([("source", "<i4"), ("byte", "u1"), ("target", "<i4")])


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, with the length and suffix automaton of each reference text."""

    languages: list[str]
    reference_bytes: list[int]
    automata: Broadcast


def train(
    labelled_docs: DataFrame,
    sample_documents: int = 512,
    reference_bytes: int = 65_536,
    max_languages: int = 200,
) -> LanguageModel:
    """Build a suffix automaton for each ``lang`` from a sample of its ``text``.

    At most ``sample_documents`` rows per language are sampled by a hash of ``doc_id``, and up to
    ``reference_bytes`` of each sample are used. Rows with no language or no letters are ignored.
    Model size is bounded: an automaton takes under 27 bytes per reference byte, and more than
    ``max_languages`` labels raises ``ValueError``.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    lang_counts = valid_docs.groupBy("lang").count().take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    # Downsample first so only about twice the sample size is shuffled per language.
    lang_strides = [
        (lang, max(count // (2 * sample_documents), 1)) for lang, count in lang_counts
    ]
    stride_map = create_map(*map(lit, chain(*lang_strides))).cast("map<string, bigint>")
    sample_hash = xxhash64(coalesce(col("doc_id").cast("string"), "text"))
    excerpts = valid_docs.filter(sample_hash % stride_map[col("lang")] == 0).select(
        "lang",
        sample_hash.alias("draw"),
        right("text", lit(_EXCERPT_CHARS)).alias("text"),
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    ranked = excerpts.distinct().withColumn("place", row_number)
    sample = ranked.filter(col("place") <= sample_documents)

    def build_language_automaton(group: pa.Table) -> pa.Table:
        reference = _build_reference_text(
            group.sort_by("place")["text"].combine_chunks(), reference_bytes
        )
        edges = build_suffix_automaton(reference).tobytes()
        return pa.table(
            {"lang": group["lang"][:1], "size": [len(reference)], "edges": [edges]}
        )

    automata_df = sample.groupBy("lang").applyInArrow(
        build_language_automaton, "lang string, size bigint, edges binary"
    )
    rows = sorted(automata_df.collect())
    automata = labelled_docs.sparkSession.sparkContext.broadcast(
        [bytes(row.edges) for row in rows]
    )
    return LanguageModel(
        [row.lang for row in rows], [row.size for row in rows], automata
    )


def predict(text: Column, model: LanguageModel) -> Column:
    """Predict the language of the whole text as a ``PREDICTION_SCHEMA`` struct.

    Case, digits and punctuation are ignored. Each phrase costs the bits needed to encode its offset
    in the reference, which makes references of different lengths comparable. ``score`` is the
    predicted language's normalized probability, where each phrase saved doubles a language's odds.
    Ties go to the first language in sort order. Null text, text without letters, or a model with no
    languages returns ``und``, score 0 and null ``bits_per_byte``.
    """
    return make_text_udf(partial(_predict, model), PREDICTION_SCHEMA)(text)


def with_language_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the fields of ``predict`` as columns, overwriting any columns with the same names."""
    predicted = docs.withColumn("lang_pred", predict(col("text"), model))
    field_names = ("lang_pred", "score", "bits_per_byte")
    return predicted.withColumns({name: col("lang_pred")[name] for name in field_names})


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows with a confident language prediction, using it to fill in a null ``lang``.

    By default a row is dropped if no language scores at least 0.5, or if its phrases cost more bits
    than its raw bytes, as with an unknown script. The output has the same columns as ``docs``.
    """
    predicted = docs.select(
        struct("*").alias("row"), predict(col("text"), model).alias("found")
    )
    prediction = col("found")
    confident_docs = predicted.filter(
        (prediction.score >= min_score)
        & (prediction.bits_per_byte <= max_bits_per_byte)
    )
    filled_row = col("row").withField(
        "lang", coalesce("row.lang", prediction.lang_pred)
    )
    return confident_docs.select(filled_row.alias("row")).select("row.*")


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the edges of the suffix automaton matching exactly the substrings of ``text``."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *transition)
        for state, outgoing in enumerate(transitions)
        for transition in outgoing.items()
    ]
    return np.array(edges, _EDGE_DTYPE)


def count_phrases(texts: list[bytes], automata: list[np.ndarray]) -> np.ndarray:
    """Count the phrases in each text under each automaton. Texts must not contain NUL bytes."""
    chunk_counts = np.array([-(-len(text) // CHUNK_BYTES) for text in texts])
    padded = b"".join(text + bytes(-len(text) % CHUNK_BYTES) for text in texts)
    transposed = np.frombuffer(padded, np.uint8).reshape(-1, CHUNK_BYTES).T.tobytes()
    counts = []
    for edges in automata:
        table, byte_to_column, start_cell = _build_transition_table(edges)
        cells = np.full(chunk_counts.sum(), start_cell, np.int32)
        phrase_counts = np.zeros_like(cells)
        for column_idx in np.frombuffer(
            transposed.translate(byte_to_column), np.uint8
        ).reshape(CHUNK_BYTES, -1):
            cells = table.take((cells >> 1) + column_idx)
            phrase_counts += cells & 1
        counts.append(run_sums(phrase_counts, chunk_counts))
    return np.array(counts)


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, bytes, int]:
    """Return a flat transition table, the byte-to-column mapping, and the start cell.

    A cell holds twice the next row's offset, plus one if the byte starts a new phrase. The last row
    is the state outside any phrase. Column 0 is padding; column 1 is any byte not in the reference.
    """
    alphabet = np.flatnonzero(np.bincount(edges["byte"]))
    byte_to_column = np.minimum(np.arange(256), 1).astype(np.uint8)
    byte_to_column[alphabet] = 2 + np.arange(len(alphabet))
    width = len(alphabet) + 2
    last_row = int(edges["target"].max(initial=0)) + 1
    start_cell = 2 * width * last_row
    cells = 2 * width * edges["target"]
    column_idx = byte_to_column[edges["byte"]]
    from_root = edges["source"] == 0
    restart_row = np.full(width, start_cell + 1, np.int32)
    restart_row[0], restart_row[column_idx[from_root]] = (
        start_cell,
        cells[from_root] + 1,
    )
    table = np.tile(restart_row, last_row + 1)
    table[edges["source"] * width + column_idx] = cells
    return table, byte_to_column.tobytes(), start_cell


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and leave a single space before, between and after its words."""
    normalized = []
    for text in as_bytes(pc.utf8_lower(texts)):
        text = b" %b " % text.translate(LETTERS_TABLE)
        while b"  " in text:
            text = text.replace(b"  ", b" ")
        normalized.append(text)
    return normalized


def _build_reference_text(texts: pa.Array, max_bytes: int) -> bytes:
    """Interleave the texts' chunks round-robin, deduplicate them and truncate to ``max_bytes``."""
    chunks_per_text = [
        [
            text[start : start + CHUNK_BYTES]
            for start in range(0, len(text), CHUNK_BYTES)
        ]
        for text in _normalize_texts(texts)
    ]
    return b"".join(
        dict.fromkeys(chain(*zip_longest(*chunks_per_text, fillvalue=b"")))
    )[:max_bytes]


def _predict(model: LanguageModel, column: pa.Array) -> pa.StructArray:
    num_rows = len(column)
    if not model.languages:
        nulls = pa.nulls(num_rows, pa.float64())
        return to_struct_array(
            lang_pred=[UNDETERMINED] * num_rows,
            score=np.zeros(num_rows),
            bits_per_byte=nulls,
        )
    has_letter = (
        pc.match_substring_regex(column, r"\pL").fill_null(False).to_numpy(False)
    )
    texts = _normalize_texts(column)
    automata = [np.frombuffer(edges, _EDGE_DTYPE) for edges in model.automata.value]
    # A phrase is encoded as an offset in the reference or as one of 256 literal bytes.
    phrase_bits = np.log2(np.array(model.reference_bytes) + 256)
    bits = count_phrases(texts, automata) * phrase_bits[:, None]
    min_bits = bits.min(axis=0)
    best_languages = np.array(model.languages, object)[bits.argmin(axis=0)]
    return to_struct_array(
        lang_pred=np.where(has_letter, best_languages, UNDETERMINED),
        score=has_letter / np.exp2((min_bits - bits) / phrase_bits.max()).sum(axis=0),
        bits_per_byte=pa.array(
            min_bits / [len(text) for text in texts], mask=~has_letter
        ),
    )
