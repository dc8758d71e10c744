"""Levenshtein edit distance and fast distance threshold checks."""

_ANCHOR_LENGTH = 12


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance using Myers' bit-parallel algorithm."""
    longer, shorter = sorted((left, right), key=len, reverse=True)
    char_masks: dict[str, int] = {}
    for i, char in enumerate(longer):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(longer)) - 1
    vert_pos, vert_neg = full_mask, 0
    for char in shorter:
        matches = char_masks.get(char, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        vert_pos = ((vert_pos & diag_zero) << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(shorter) + vert_pos.bit_count() - vert_neg.bit_count()


def is_within_edit_distance(left: str, right: str, max_distance: int) -> bool:
    """Return whether the distance is at most ``max_distance``. Exact, with cheap bounds short-circuiting most cases."""
    if abs(len(left) - len(right)) > max_distance:
        return False
    if _edit_distance_upper_bound(left, right) <= max_distance:
        return True
    # A single edit removes at most three of a string's trigrams.
    if len(_trigrams(left) - _trigrams(right)) > 3 * max_distance:
        return False
    left, right = _strip_common_affixes(left, right)
    # Trimming the same number of characters from the end of both strings never increases their distance.
    trim_length = min(len(left), len(right)) - 7 * max_distance // 4
    if (
        trim_length > max_distance
        and edit_distance(left[:-trim_length], right[:-trim_length]) > max_distance
    ):
        return False
    return edit_distance(left, right) <= max_distance


def _trigrams(text: str) -> set[tuple[str, str, str]]:
    return set(zip(text, text[1:], text[2:]))


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if left[low:mid] == right[low:mid] else (low, mid - 1)
    return low


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    prefix_length = _common_prefix_length(left, right)
    suffix_length = _common_prefix_length(
        left[prefix_length:][::-1], right[prefix_length:][::-1]
    )
    return (
        left[prefix_length : len(left) - suffix_length],
        right[prefix_length : len(right) - suffix_length],
    )


def _edit_distance_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the edit distance by recursively splitting both strings at common substrings."""
    left, right = _strip_common_affixes(left, right)
    for left_split in (
        (len(left) // 2, len(left) // 3, 2 * len(left) // 3)
        if len(left) >= 3 * _ANCHOR_LENGTH
        else ()
    ):
        right_split = right.find(
            left[left_split : left_split + _ANCHOR_LENGTH],
            max(0, left_split - abs(len(left) - len(right)) - len(left) // 16),
        )
        if right_split >= 0:
            return _edit_distance_upper_bound(
                left[:left_split], right[:right_split]
            ) + _edit_distance_upper_bound(left[left_split:], right[right_split:])
    return max(len(left), len(right))
