"""Runtime Bloom filters that drop rows with no join match before they are parsed or shuffled.

Spark only injects these filters for keys read directly from a table, whereas the keys here are parsed from text.
Unlike a broadcast of the keys, a filter has a bounded size: extra keys only raise the false positive rate. Always
follow the filter with an exact join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 8 * 1024 * 1024

_WORD_BYTES = 8
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 4


def might_match(
    keys: DataFrame, *probe_cols: Column, max_bytes: int = MAX_BYTES
) -> Column:
    """Return a Bloom filter predicate that tests whether ``probe_cols`` might match a row of ``keys``.

    ``probe_cols`` defaults to the column names of ``keys`` and must have the same types. ``keys`` is read twice.
    There are no false negatives. The false positive rate is about 0.3% for up to three keys per eight bytes of
    ``max_bytes``, and about 8% with four times as many keys.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, max_bytes // _WORD_BYTES)

    def hash_key(*key_cols: Column | str) -> tuple[Column, Column]:
        """Return a key's word index and bitmask. All its bits are in one word, so a probe needs only one lookup."""
        digest = F.xxhash64(*key_cols)
        bit_positions = [
            F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        ]
        mask = reduce(
            Column.bitwiseOR,
            [F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions],
        )
        return F.pmod(F.shiftright(digest, 6 * _BITS_PER_KEY), num_words).cast(
            "int"
        ).alias("word"), mask.alias("bits")

    zero_words = keys.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    words = (
        keys.select(*hash_key(*keys.columns))
        .union(zero_words)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitset = words.agg(
        F.expr("sort_array(collect_list(struct(word, bits))).bits")
    ).scalar()
    word_index, mask = hash_key(*probe_cols or keys.columns)
    return F.bitwise_not(F.get(bitset, word_index)).bitwiseAND(mask).eqNullSafe(0)
