"""Checks and repairs of ``array<float>`` text vectors."""

from outcomelens.functions.numbers import INFINITY, finite_or_null, is_finite


def all_finite(vector: str) -> str:
    """Check that no element is null, NaN or infinite.

    Uses two compiled scans instead of a per-element lambda: ``array_contains`` returns null when the
    array contains a null, and ``array_max`` ranks NaN above infinity.
    """
    return f"coalesce(NOT array_contains({vector}, float('-inf')) AND array_max({vector}) < {INFINITY}, false)"


def fill_missing_elements(vector: str, dimensions: int) -> str:
    """Pad or truncate to ``dimensions`` elements and fill missing ones with 0. Valid vectors are unchanged."""
    return f"""CASE
        WHEN {vector} IS NULL THEN array_repeat(0F, {dimensions})
        WHEN size({vector}) = {dimensions} AND {all_finite(vector)} THEN {vector}
        ELSE zip_with(
            slice({vector}, 1, {dimensions}), array_repeat(0F, {dimensions}),
            (element, zero) -> IF({is_finite("element")}, element, zero))
    END"""


def count_missing_elements(vector: str) -> str:
    """Count the elements that are null, NaN or infinite."""
    return f"IF({all_finite(vector)}, 0, size(filter({vector}, element -> {finite_or_null('element')} IS NULL)))"


def l2_norm(vector: str) -> str:
    """Compute the vector's L2 norm in double precision."""
    return f"sqrt(aggregate({vector}, 0D, (total, element) -> total + double(element) * element))"
