"""Vectorized Smith-Waterman local alignment of one word sequence against a batch of passages."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score into the high 32 bits and its alignment's start column into the low 32 bits.
_UNIT = 1 << 32


def align(
    query: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best alignment score and its half-open column range for each row of ``passages``.

    Only one row of each score matrix is stored. The gap penalty is linear, so horizontal gaps are
    computed with a cumulative maximum and the only loop is over the words of ``query``.
    """
    num_passages, width = passages.shape
    columns = np.arange(width + 1)
    gap_penalties = columns * (GAP * _UNIT)
    cells = np.tile(columns, (num_passages, 1))
    best_cells = cells.copy()
    for word in query:
        diagonal = cells[:, :-1] + np.where(
            passages == word, MATCH * _UNIT, MISMATCH * _UNIT
        )
        cells = np.maximum(cells + GAP * _UNIT, columns)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        np.maximum(best_cells, cells, out=best_cells)
    ends = (best_cells // _UNIT).argmax(axis=1)
    scores, starts = np.divmod(best_cells[np.arange(num_passages), ends], _UNIT)
    return scores, starts, ends
