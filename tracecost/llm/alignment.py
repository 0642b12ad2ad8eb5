"""Edit distance threshold checks using banded alignment."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Sequence

_STRIPE = 256


def within_edit_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if len(left) < len(right):
        left, right = right, left
    lower_bound = (Counter(left) - Counter(right)).total()
    if lower_bound > max_edits:
        return False
    # Near-duplicates need only a narrow band, so start near the lower bound and double as needed.
    band = min(max_edits, 2 * lower_bound + _STRIPE)
    while (
        cost := banded_edit_distance(left, right, band)
    ) > max_edits and band < max_edits:
        band = min(max_edits, 2 * band)
    return cost <= max_edits


def banded_edit_distance(
    longer: Sequence[Hashable], shorter: Sequence[Hashable], band: int
) -> int:
    """Return the banded alignment cost, which equals the edit distance if that is at most ``band``.

    Uses the bit-parallel algorithm of Myers (1999). Each column of the dynamic programming table
    is stored as two bit vectors, ``vp`` and ``vn``, marking positive and negative vertical deltas.
    Each stripe of columns keeps only the rows from ``top`` to ``bottom``, which are those reachable
    by an alignment of cost at most ``band``.
    """
    length_diff = len(longer) - len(shorter)
    margin = max(0, band - length_diff) // 2
    top = bottom = top_cost = vp = vn = 0
    for start in range(0, len(shorter), _STRIPE):
        stripe = shorter[start : start + _STRIPE]
        n_added = min(len(longer), start + len(stripe) + length_diff + margin) - bottom
        vp |= _low_bits_mask(n_added) << (bottom - top)
        n_dropped = max(0, start - margin) - top
        top_cost += (vp & _low_bits_mask(n_dropped)).bit_count() - (
            vn & _low_bits_mask(n_dropped)
        ).bit_count()
        vp, vn = vp >> n_dropped, vn >> n_dropped
        top, bottom = top + n_dropped, bottom + n_added

        row_mask = _low_bits_mask(bottom - top)
        match_masks = dict.fromkeys(stripe, 0)
        for row, symbol in enumerate(longer[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        for symbol in stripe:
            diag_zero = match_masks[symbol] | vn
            diag_zero |= ((diag_zero & vp) + vp) ^ vp
            hp = (vn | ~(diag_zero | vp)) << 1 | 1
            hn = (vp & diag_zero) << 1
            vp = (hn | ~(hp | diag_zero)) & row_mask
            vn = hp & diag_zero & row_mask
        top_cost += len(stripe)
    return top_cost + vp.bit_count() - vn.bit_count() + len(longer) - bottom


def _low_bits_mask(n_bits: int) -> int:
    return (1 << n_bits) - 1
