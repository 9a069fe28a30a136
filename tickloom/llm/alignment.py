"""Banded alignment of two integer sequences."""

import numpy as np

from tickloom.session import register_module_by_value

register_module_by_value(__name__)

_FIRST_BAND = 64
_BLOCK_ROWS = 2048


def has_common_subsequence(one: np.ndarray, other: np.ndarray, needed: int) -> bool:
    """Return whether the sequences have a common subsequence of at least ``needed`` symbols.

    Such an alignment skips few symbols, so it stays in a band around the diagonal. The search starts with a narrow
    band and widens it until it finds a match or covers every feasible alignment.
    """
    one, other = one[np.isin(one, other)], other[np.isin(other, one)]
    shorter, longer = sorted((one, other), key=len)
    max_skips = len(shorter) - needed
    if max_skips < 0:
        return False
    if np.count_nonzero(shorter == longer[: len(shorter)]) >= needed:
        return True
    band = min(_FIRST_BAND, max_skips)
    while banded_lcs_length(shorter, longer, band) < needed:
        if band == max_skips:
            return False
        band = min(4 * band, max_skips)
    return True


def banded_lcs_length(shorter: np.ndarray, longer: np.ndarray, band: int) -> int:
    """Return a lower bound on the longest common subsequence (LCS) length.

    The result is at least the length of any common subsequence that skips at most ``band`` symbols of ``shorter``.

    Uses the bit-parallel algorithm of Crochemore et al. (2001): one integer stores a dynamic programming row, with a
    zero bit wherever the length increases. For each block of rows, it covers only the columns within the band.
    """
    prefix_lcs, row_bits, left, right = 0, 0, 0, 0
    for block_start in range(0, len(shorter), _BLOCK_ROWS):
        block = shorter[block_start : block_start + _BLOCK_ROWS]
        n_dropped = max(block_start - band, 0) - left
        n_added = (
            min(
                block_start + len(block) + band + len(longer) - len(shorter),
                len(longer),
            )
            - right
        )
        row_bits |= _low_bits_mask(n_added) << (right - left)
        prefix_lcs += n_dropped - (row_bits & _low_bits_mask(n_dropped)).bit_count()
        row_bits = row_bits >> n_dropped
        left = left + n_dropped
        right = right + n_added
        symbol_masks = _build_symbol_masks(longer[left:right], block)
        band_mask = _low_bits_mask(right - left)
        for symbol in block.tolist():
            match_bits = row_bits & symbol_masks.get(symbol, 0)
            row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & band_mask
    return prefix_lcs + right - left - row_bits.bit_count()


def _build_symbol_masks(window: np.ndarray, symbols: np.ndarray) -> dict[int, int]:
    masks: dict[int, int] = {}
    positions = np.flatnonzero(np.isin(window, symbols))
    for pos, symbol in zip(positions.tolist(), window[positions].tolist()):
        masks[symbol] = masks.get(symbol, 0) | 1 << pos
    return masks


def _low_bits_mask(n_bits: int) -> int:
    return (1 << n_bits) - 1
