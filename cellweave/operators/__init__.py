"""DataFrame transformations.

Two terms are used throughout. *Entries* are raw ``(row_idx, col_idx, val)`` rows, which may
contain nulls, zeros and duplicate coordinates. *Cells* are entries in canonical form, with one
non-zero value per coordinate pair. The ``by`` argument lists extra key columns that identify
independent matrices within a single DataFrame.
"""
