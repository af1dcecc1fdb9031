"""Encode a path as one string, which is far cheaper to extend, compare, shuffle and store than an array of names.

Each name is NUL-terminated, so encoded paths sort in the same lexicographic order as their arrays of names.
Within names, the characters 0x00 and 0x01 are replaced with order-preserving escape sequences.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridgeway.functions.arrow import to_numpy

_END, _ESCAPE = "\x00", "\x01"
_ESCAPES = (("\x01", "\x01\x02"), (_END, "\x01\x01"))


def encode_names(names: pa.Array) -> np.ndarray:
    """Encode each name as a single-element path."""
    for raw, escaped in _ESCAPES:
        names = pc.replace_substring(names, raw, escaped)
    return to_numpy(pc.binary_join_element_wise(names.cast(pa.string()), "", _END))


def encode_name_expr(name_expr: str) -> str:
    """Return the SQL expression equivalent to `encode_names`."""
    for raw, escaped in _ESCAPES:
        name_expr = (
            f"replace({name_expr}, {_hex_literal(raw)}, {_hex_literal(escaped)})"
        )
    return f"concat({name_expr}, {_hex_literal(_END)})"


def decode_path_expr(encoded_path: str) -> str:
    """Return SQL that decodes a path into an array of names. Paths without escapes skip per-name unescaping."""
    name_expr = "name"
    for raw, escaped in reversed(_ESCAPES):
        name_expr = (
            f"replace({name_expr}, {_hex_literal(escaped)}, {_hex_literal(raw)})"
        )
    parts = (
        f"split(left({encoded_path}, length({encoded_path}) - 1), {_hex_literal(_END)})"
    )
    return f"""CASE WHEN {encoded_path} = '' THEN array()
                    WHEN contains({encoded_path}, {_hex_literal(_ESCAPE)}) THEN transform({parts}, name -> {name_expr})
                    ELSE {parts} END"""


def _hex_literal(text: str) -> str:
    return f"string(X'{text.encode().hex()}')"
