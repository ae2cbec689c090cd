"""Brute-force string comparison."""


def is_one_edit_apart(a, b):
    """Return whether the Levenshtein distance between `a` and `b` is exactly one."""
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
