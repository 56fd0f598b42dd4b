"""Small synthetic corpora, and edge-case rows that every corpus operator must handle."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ko ki ra ro ta to na no mi shi tsu".split(),
    "ur": "ur sch ein ung ber ach keit ü ä pf tz ge".split(),
    "eo": "eau oi que ment é è ier eux la le an ç".split(),
}

# Names that collide with the operators' output or intermediate columns.
COLLIDING_COLUMNS = """
    anchor block capacity content copy count counts fingerprint found ids kept label labels
    lang_pred language matches n_shingles n_words payload pii_kinds place pool row score set
    set_key shard text_key total
""".split()


def _build_vocabulary(lang):
    rng = random.Random(lang)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=1 + rank % 4)) for rank in range(900)
    )
    return list(dict.fromkeys(words))


VOCABULARIES = {lang: _build_vocabulary(lang) for lang in SYLLABLES}


def generate_text(seed, size=120, lang="ka"):
    """Generate ``size`` words of a synthetic language, sampled from a Zipf distribution."""
    words = VOCABULARIES[lang]
    weights = [1 / (rank + 1) for rank in range(len(words))]
    return " ".join(random.Random(seed).choices(words, weights, k=size))


def mutate_text(text, seed, num_changes):
    """Replace ``num_changes`` randomly chosen words with unique, seed-specific tokens."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-5, None, None),
    (9001, None, "ka"),
    (9002, "", "ka"),
    (9003, " \t\r\n\x0b\x0c ", None),
    (9004, "One", "ur"),
    (9005, "ONE", None),
    (9006, "12345 !!! <|endoftext|> a<|startoftext|>b it's I'LL", "ka"),
    (
        9007,
        "nul\x00byte unit\x1fmark no break next\u0085line ΣΑΣ İ é ́x 😀 ภาษาไทย",
        "eo",
    ),
    (9008, "x" * 20_000, "ka"),
    (9009, generate_text("very long", 60_000), "ka"),
    (9010, "a b c\n\na b c\n \n \na b c \n#*$%&|<>", "ka"),
    (9011, generate_text("repeated row"), "ka"),
    (9011, generate_text("repeated row"), "ka"),
    (9011, generate_text("same id, other text"), "ka"),
    (None, generate_text("no id"), "ka"),
    (2**62 + 1, generate_text("huge id", lang="ur"), None),
]


def documents(spark, rows, add_colliding_columns=True):
    """Build a multi-partition (doc_id, text, lang) DataFrame, optionally with colliding columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in padded_rows], DOCUMENT_SCHEMA
    )
    extra_columns = [
        f"'extra' AS `{name}`" for name in COLLIDING_COLUMNS if add_colliding_columns
    ]
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sort_rows(rows):
    """Return the rows as tuples in a deterministic order based only on their values."""
    return sorted(map(tuple, rows), key=repr)
