"""Bitsets of ids stored as 64-bit words. Sequential ids take one bit each instead of one row."""


def word_index_sql(id_expr: str) -> str:
    """Return the index of the 64-bit word that contains the id."""
    return f"shiftright({id_expr}, 6)"


def bit_mask_sql(id_expr: str) -> str:
    """Return a 64-bit mask with only the id's bit set."""
    return f"shiftleft(1L, int({id_expr} & 63))"
