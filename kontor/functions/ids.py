"""Time-sortable 128-bit ids in Crockford base-32 (ULID layout).

The top 48 bits hold a millisecond time and the low 80 bits the first 80 bits
of the SHA-256 digest of the account id, so ids of one account sort by time.
The 26 characters split as 10 for the time (the first carrying 3 bits) and
8 + 8 for the two 40-bit halves of the hash; each piece is converted with
``conv`` and mapped onto the Crockford alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crockford base-32 digits; ``conv`` writes the same positions as 0-9A-V.
CROCKFORD = "0123456789ABCDEFGHJKMNPQRSTVWXYZ"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_TIME_MASK = (1 << 48) - 1


def _base32(c: Column, width: int) -> Column:
    return F.lpad(F.translate(c, _CONV_DIGITS[10:], CROCKFORD[10:]), width, "0")


def ulid(millis: Column, account: Column) -> Column:
    """ULID of a millisecond time and an account id; null if either is null."""
    digest = F.sha2(account, 256)
    time_part = _base32(F.conv((millis.cast("long").bitwiseAND(F.lit(_TIME_MASK))).cast("string"), 10, 32), 10)
    high = _base32(F.conv(F.substring(digest, 1, 10), 16, 32), 8)
    low = _base32(F.conv(F.substring(digest, 11, 10), 16, 32), 8)
    return F.when(millis.isNotNull() & account.isNotNull(), F.concat(time_part, high, low))


def ulid_millis(ulid: Column) -> Column:
    """The millisecond time that a ULID begins with; null if the text is none."""
    digits = F.translate(F.substring(ulid, 1, 10), CROCKFORD[10:], _CONV_DIGITS[10:])
    return F.when(ulid.rlike(f"^[{CROCKFORD}]{{26}}$"), F.conv(digits, 32, 10).cast("long"))
