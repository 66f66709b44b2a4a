"""Small test dataset in which every table has hot keys, duplicates, nulls and boundary cases.

All data is synthetic, including the deliberately malformed JSON.
"""

import json
import math
import random

import pyarrow.parquet as pq

from cellweave.sources.schemas import RUN_RECORD_SCHEMA, TABLE_SCHEMAS
from tests.support import create_arrow_table, random_entries

MATRIX_SIZE = 40
DAY_MS = 86_400_000

MALFORMED_DOCUMENTS = [
    "",
    "{}",
    "[1, 2, 3]",
    "7",
    '{"row": 1, "col": 2, "va',
    '{"row": 1, "col": 2, "val": 3} trailing',
    '{"row": 1, "col": 2, "val": 3}, 0]',
    "{'row': 1, 'col': 2, 'val': 3}",
    '{"Row": 1, "Col": 2, "Val": 3}',
    '{"row": "1", "col": 2.0, "val": 3}',
    '{"row": null, "col": true, "val": 1e2}',
    '{"row": 1, "col": [2], "val": 9223372036854775808}',
    '{"meta": {"row": 1, "col": 2, "val": 3}}',
]


def write_tables(output_dir, rows_by_table):
    """Write every known table as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_document_json(row, col, val):
    return json.dumps({"row": row, "col": col, "val": val})


def make_index_action(doc_id, **metadata):
    return json.dumps({"index": {**metadata, "_id": doc_id}})


def make_edge_case_tables():
    rng = random.Random(11)
    params, results = _make_run_history(rng)
    return {
        "matrix_a": _make_matrix(rng, 1)
        + [(i, 5, rng.randint(-9, 9)) for i in range(1, MATRIX_SIZE + 3)],
        "matrix_b": _make_matrix(rng, 2)
        + [(5, k, rng.randint(-9, 9)) for k in range(-1, MATRIX_SIZE)],
        "matrix_real": [(i, j, v and v / 4) for i, j, v in _make_matrix(rng, 3)]
        + [(1, 1, math.nan), (2, 5, math.inf), (2, 5, -math.inf)],
        "dense_operand": _make_dense_rows(rng),
        "vector_cells": _make_vectors(rng),
        "cell_writes": _make_writes(rng),
        "matrix_docs": _make_documents(rng),
        "bulk_requests": _make_requests(rng),
        "sweep_trials": [
            (1, 6, 0.625, 3),
            (2, 1, 1.0, 1),
            (3, 10**8, 1e-15, 9),
            (4, 3, 0.0, 2),
        ],
        "sweep_draws": _draws(rng),
        "run_params": params,
        "run_results": results,
        "orders": [(key, rng.choice([None, 1, 1, 2, 3])) for key in range(20)],
        "lineitem": [
            (rng.choice([3, key % 25]), rng.choice([None, 1, 2, 3]), quantity)
            for key, quantity in enumerate([None, math.nan, -2.0, 2.0, 0.5, 7.0] * 15)
        ],
    }


def _make_matrix(rng, seed):
    dense_row = [(7, j, rng.randint(-3, 3)) for j in range(1, MATRIX_SIZE + 1)]
    return random_entries(seed, 90, MATRIX_SIZE) + dense_row + [(3, 7, 2)] * 60


def _make_dense_rows(rng):
    valid_rows = [
        (rng.randint(1, 12), [rng.randint(-8, 8) / 2 for _ in range(8)])
        for _ in range(20)
    ]
    invalid_values = [
        None,
        [],
        [1.0] * 7,
        [1.0] * 9,
        [None] + [1.0] * 7,
        [math.nan] * 8,
        [math.inf] * 8,
    ]
    return (
        valid_rows
        + valid_rows[:2]
        + [(5, vals) for vals in invalid_values]
        + [(None, [1.0] * 8)]
    )


def _make_vectors(rng):
    cells = [
        (rng.randint(1, MATRIX_SIZE + 5), name, rng.randint(-8, 8) / 4)
        for name in "xy" * 40
    ]
    invalid_entries = [(None, 1.0), (5, None), (5, math.nan)]
    invalid_cells = [(idx, name, val) for name in "xy" for idx, val in invalid_entries]
    return (
        cells
        + invalid_cells
        + [(2, "start", None), (2, "start", 0.0), (999, "start", 1.0), (5, "X", 9.0)]
    )


def _shuffle_with_duplicates(rng, rows):
    """Return the rows in random order, with some duplicated once and one duplicated many times."""
    rows = rows + rows[::7] + rows[-1:] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_writes(rng):
    entries = random_entries(4, 120, 9) + [(3, 7, val) for val in range(-20, 20)]
    names = ["matrix-a", "matrix-a", "matrix-b", "Matrix-A"]
    return _shuffle_with_duplicates(
        rng,
        [
            (seq, rng.randint(-2, 3) * 1_800_000, rng.choice(names), *entry)
            for seq, entry in enumerate(entries, start=-5)
        ],
    )


def _make_documents(rng):
    texts = [
        make_document_json(*entry) for entry in random_entries(5, 90, 8)
    ] + MALFORMED_DOCUMENTS
    texts += [
        None,
        ' {"val":2,\t"note":"größe","col":1,"row":1}\r',
        make_document_json(MATRIX_SIZE + 1, 1, 1),
    ]
    names = ["matrix-a", "matrix-b", "other"]
    types = ["elem"] * 9 + ["draft"]
    rows = [
        (str(i), rng.choice(names), rng.choice(types), text)
        for i, text in enumerate(texts)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _make_requests(rng):
    targets = [
        {},
        {"_index": 7},
        *({"_index": n} for n in ("matrix-b", "", "../Größe", "007")),
    ]

    def make_bulk_item():
        action = make_index_action(
            rng.choice(["hot", "hot", "a", "A", "", 5, None]), **rng.choice(targets)
        )
        document = make_document_json(
            rng.randint(-1, 3), rng.randint(0, 3), rng.randint(-2, 2)
        )
        malformed = rng.choice(MALFORMED_DOCUMENTS)
        return rng.choices(
            [[action, document], [action, malformed], [malformed, document]], [8, 1, 1]
        )[0]

    payloads = [
        None,
        "",
        "\n",
        make_index_action("alone"),
        make_index_action("alone") + "\n",
    ]
    for line_end, suffix in [
        ("\n", "\n"),
        ("\r\n", "\r\n"),
        ("\n", ""),
        ("\n", "\n\n"),
    ] * 3:
        payloads.append(
            line_end.join(line for _ in range(12) for line in make_bulk_item()) + suffix
        )
    return _shuffle_with_duplicates(
        rng, [(i, -i, "matrix-a", text) for i, text in enumerate(payloads)]
    )


def _draws(rng):
    return _shuffle_with_duplicates(
        rng,
        [
            (seq, rng.choice([1, 1, 1, 2, 3, 99]), rng.choice("AB"), *entry)
            for seq, entry in enumerate(random_entries(6, 200, 7))
        ],
    )


def _make_run_history(rng):
    timestamps = [
        day * DAY_MS + offset for day in (-1, 0, 1, 3, 6) for offset in (-1, 0, 1, 5000)
    ]
    densities = [0.25, 0.25, 0.25, 0.5, 0.0, None, math.nan, math.inf]
    params = [
        (rng.choice([4, 10]), rng.choice(timestamps), rng.choice(densities))
        for _ in range(70)
    ]
    params += [
        (MATRIX_SIZE - 1, 9 * DAY_MS, 0.5),
        (MATRIX_SIZE, 9 * DAY_MS, None),
        (MATRIX_SIZE, 9 * DAY_MS, 0.1),
    ]

    def random_field_value(name, data_type):
        choices = {
            "time_ms": timestamps,
            "n": [4, 4, 4, 10, 0],
            "d": densities,
            "g": [2] * 6 + [None],
            "nodes": [1, 1, 1, 1, 4, None],
            "elap_sec": [
                1.0,
                1.0,
                2.5,
                3.0,
                4.0,
                5.5,
                40.0,
                0.0,
                None,
                math.nan,
                math.inf,
            ],
        }
        default_choices = (
            [16, 4, 8, 0, -40, None]
            if data_type == "long"
            else [0.25, 1.0, -1.0, None, math.inf]
        )
        return rng.choice(choices.get(name, default_choices))

    results = [
        tuple(
            random_field_value(*field.split()) for field in RUN_RECORD_SCHEMA.split(",")
        )
        for _ in range(160)
    ]
    return _shuffle_with_duplicates(rng, params), _shuffle_with_duplicates(rng, results)
