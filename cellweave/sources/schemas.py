"""Explicit schemas for all inputs and outputs, to avoid schema inference."""

# Names under which the two operands and their product are stored.
LEFT_MATRIX = "matrix-a"
RIGHT_MATRIX = "matrix-b"
PRODUCT_MATRIX = "matrix-c"

ENTRY_SCHEMA = "row_idx long, col_idx long, val long"
REAL_ENTRY_SCHEMA = "row_idx long, col_idx long, val double"
DENSE_ROW_SCHEMA = "row_idx long, vals array<double>"
VECTOR_CELL_SCHEMA = "idx long, vec_name string, val double"
CELL_WRITE_SCHEMA = f"seq long, time_ms long, matrix_name string, {ENTRY_SCHEMA}"
RAW_DOCUMENT_SCHEMA = (
    "doc_id string, matrix_name string, doc_type string, doc_json string"
)
BULK_REQUEST_SCHEMA = (
    "request_id long, time_ms long, matrix_name string, payload string"
)
TRIAL_SCHEMA = "trial_id long, n long, density double, elem_max long"
DRAW_SCHEMA = f"seq long, trial_id long, side string, {ENTRY_SCHEMA}"
PARAMS_SCHEMA = "n long, time_ms long, d double"
RUN_STATISTICS_SCHEMA = (
    "g long, n long, d double, nn long, gg long, dnn long, dnn_gg long, "
    "a_den double, b_den double, c_den double, rel_den double, "
    "ab_norm double, a_norm double, b_norm double, c_norm double, "
    "a_ct long, b_ct long, c_ct long, grp_cnt_avg long"
)
RUN_RECORD_SCHEMA = (
    f"elap_sec double, time_ms long, nodes long, {RUN_STATISTICS_SCHEMA}"
)

TABLE_SCHEMAS = {
    "matrix_a": ENTRY_SCHEMA,
    "matrix_b": ENTRY_SCHEMA,
    "matrix_real": REAL_ENTRY_SCHEMA,
    "dense_operand": DENSE_ROW_SCHEMA,
    "vector_cells": VECTOR_CELL_SCHEMA,
    "cell_writes": CELL_WRITE_SCHEMA,
    "matrix_docs": RAW_DOCUMENT_SCHEMA,
    "bulk_requests": BULK_REQUEST_SCHEMA,
    "sweep_trials": TRIAL_SCHEMA,
    "sweep_draws": DRAW_SCHEMA,
    "run_params": PARAMS_SCHEMA,
    "run_results": RUN_RECORD_SCHEMA,
    "orders": "o_orderkey long, o_custkey long",
    "lineitem": "l_orderkey long, l_partkey long, l_quantity double",
}
