"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

_SYLLABLES = "ka lo mi ren sto ü é ba tri on ex ul fa no di 語".split()
_COLUMN_TYPES = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
# Names that the operators use for output and intermediate columns.
_CONFLICTING_COLUMNS = """row_key host page score spans items set group start end length count n_words kept
    dropped digest features half toxic ids matches depleted _hash _group _copy""".split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "one"),
    (904, "ONE"),
    (905, "É é İ \x00 😀 a b c \x1f\x7f"),
    (906, "a row that comes twice in the very same table " * 6),
    (906, "a row that comes twice in the very same table " * 6),
    (907, "one id with this text of some length"),
    (907, "and the same id with quite another text"),
    (None, "one id with this text of some length"),
    (None, "nothing but a text that has no id"),
    (None, None),
    (-(2**63), "the least id\nnothing but a text that has no id"),
]


def random_text(seed, num_words, words_per_line=0):
    """Generate random text whose words rarely repeat, within a text or across seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    step = words_per_line or num_words or 1
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text[, source]) rows, adding columns with conflicting names."""
    records = [dict(zip(_COLUMN_TYPES, row)) for row in rows]
    table = pa.Table.from_pylist(
        records, pa.schema({**_COLUMN_TYPES, "lang": pa.string()})
    )
    extra_columns = (f"'extra' AS `{name}`" for name in _CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).coalesce(2).selectExpr("*", *extra_columns)


def assert_rows_equal(actual_df, expected):
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""

    def normalize(value):
        if isinstance(value, (list, tuple)):
            return [normalize(element) for element in value]
        return bytes(value) if isinstance(value, bytearray) else value

    assert sorted(normalize(actual_df.collect()), key=repr) == sorted(
        normalize(list(expected)), key=repr
    )
