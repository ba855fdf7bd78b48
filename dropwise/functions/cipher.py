"""Letter-shift masking of text columns.

A shift moves each ASCII letter ``key mod 26`` places on in its own case's
alphabet and keeps every other character. It hides text from a casual reader
only: it is obfuscation, not security, and the key can be recovered from the
text itself (see ``dropwise.operators.masking.recover_shift_keys``).

The shift is one ``translate`` call, so it runs in generated code. For a key
held in a column the two alphabets are built per row from that key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
ALPHABET = UPPER + LOWER


def shifted_alphabet(key: int) -> str:
    k = key % 26
    return UPPER[k:] + UPPER[:k] + LOWER[k:] + LOWER[:k]


def _rotated(key: Column) -> Column:
    """The shifted alphabet for a key column (key taken mod 26, non-negative)."""
    k = F.pmod(key, F.lit(26)).cast("int")
    upper, lower = F.lit(UPPER), F.lit(LOWER)
    return F.concat(
        F.substring(upper, k + 1, 26),
        F.substring(upper, 1, k),
        F.substring(lower, k + 1, 26),
        F.substring(lower, 1, k),
    )


def shift_text(text: Column, key: int | Column) -> Column:
    """Shift the ASCII letters of ``text`` by ``key``; null stays null."""
    if isinstance(key, int):
        return F.translate(text, ALPHABET, shifted_alphabet(key))
    # F.translate only takes literal alphabets, the SQL function takes columns.
    return F.call_function("translate", text, F.lit(ALPHABET), _rotated(key))


def unshift_text(text: Column, key: int | Column) -> Column:
    """Undo ``shift_text`` with the same key."""
    if isinstance(key, int):
        return shift_text(text, -key)
    return shift_text(text, F.pmod(-key, F.lit(26)))
