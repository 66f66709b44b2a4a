"""Sparse-matrix analytics on Spark, with matrices stored as tables of cells."""

from cellweave.operators.entries import sum_entries, to_entries, transpose
from cellweave.operators.products import multiply, multiply_chain
from cellweave.operators.profiles import matrix_profile
from cellweave.session import build_session
from cellweave.sources.matrices import MatrixSink, read_matrix, write_matrix
from cellweave.sources.operands import read_entries
from cellweave.sources.workspace import Workspace

__all__ = [
    "MatrixSink",
    "Workspace",
    "build_session",
    "matrix_profile",
    "multiply",
    "multiply_chain",
    "read_entries",
    "read_matrix",
    "sum_entries",
    "to_entries",
    "transpose",
    "write_matrix",
]
