"""A Bloom filter for pruning rows before a shuffle when only a few of them can match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.bitmaps import bit_mask, word_index
from faultline.sources.scratch import materialize

FILTER_WORDS = 2**20


class BloomFilter:
    """An approximate set of 64-bit hashes, stored as a bitmap of at most ``words`` rows and so safe to broadcast.

    It has no false negatives. The false positive rate grows with the number of hashes, to about 10% at
    seven million with the default size. Callers verify matches exactly, so false positives only cost time.
    """

    def __init__(self, rows: DataFrame, digest: Column, words: int = FILTER_WORDS):
        self._words = words
        bitmap = rows.groupBy(self._word(digest).alias("_word")).agg(
            F.bit_or(bit_mask(digest)).alias("_bits")
        )
        self._bitmap = F.broadcast(materialize(bitmap))

    def matches(self, rows: DataFrame, digest: Column) -> DataFrame:
        """Return the rows whose ``digest`` may be in the set."""
        return rows.join(self._bitmap, self._is_set(digest), "left_semi")

    def _word(self, digest: Column) -> Column:
        return F.pmod(word_index(digest), F.lit(self._words))

    def _is_set(self, digest: Column) -> Column:
        return (self._word(digest) == F.col("_word")) & (
            bit_mask(digest).bitwiseAND(F.col("_bits")) != 0
        )
