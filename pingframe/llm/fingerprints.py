"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The hash's top bits choose one of BINS
bins, and a bin keeps its smallest hash. An empty bin borrows from the
non-empty one that a hash of both bin numbers ranks first (optimal
densification), so equal sets borrow equally. The low BITS bits of each bin
are stored, and the chance that those agree by accident is taken off when two
fingerprints are compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS, BITS = 128, 8
SHINGLE_WORDS = 5
_BIN_SHIFT = 63 - (BINS.bit_length() - 1)
_LOW = (1 << BITS) - 1


def _named(value: Column, use) -> Column:
    """use(value) with value computed once, however often it occurs in it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bin(value: Column) -> Column:
    return F.shiftright(value, _BIN_SHIFT)


def shingle_hashes(text: Column) -> Column:
    """Non-negative hashes of all runs of five words; a shorter text is one
    shingle, and a text without words has none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def rolled(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - SHINGLE_WORDS),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE_WORDS)]))
        return (F.when(F.size(h) >= SHINGLE_WORDS, runs).when(F.size(h) > 0, F.array(F.xxhash64(h)))
                .otherwise(F.array().cast("array<bigint>")))

    return F.transform(_named(F.transform(words, lambda w: F.xxhash64(w)), rolled), lambda v: F.shiftrightunsigned(v, 1))


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text, as hexadecimal digits.

    Equal texts have equal fingerprints. Null and empty texts, and those of
    blanks alone, have the fingerprint of zeros.
    """
    def smallest(ordered: Column) -> Column:
        # In ascending order, a bin's smallest hash is where a new bin begins.
        return F.filter(ordered, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(ordered, i - 1))))

    def densified(kept: Column) -> Column:
        return _named(F.transform(kept, _bin), lambda bins: F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)),
            lambda b: _named(F.array_position(bins, b.cast("long")), lambda at: F.when(
                at > 0, F.get(kept, (at - 1).cast("int")).bitwiseAND(_LOW)).otherwise(borrowed(kept, b)))))

    def borrowed(kept: Column, empty: Column) -> Column:
        ranked = F.transform(kept, lambda v: F.xxhash64(empty, _bin(v)).bitwiseAND(~_LOW).bitwiseOR(v.bitwiseAND(_LOW)))
        return F.coalesce(F.array_min(ranked), F.lit(0)).bitwiseAND(_LOW)

    values = _named(_named(F.sort_array(shingle_hashes(text)), smallest), densified)
    return F.array_join(F.transform(values, lambda v: F.lpad(F.hex(v), BITS // 4, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, 0 to 1."""
    digits = BITS // 4
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(one, i * digits + 1, F.lit(digits))
                           == F.substring(other, i * digits + 1, F.lit(digits))))
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
