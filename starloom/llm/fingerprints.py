"""Compact document fingerprints using one-permutation MinHash, implemented with built-in Spark functions.

Each shingle is hashed once. The hash's leading bits select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin probes other bins in its own random order and takes its value from the first non-empty one
(optimal densification; Shrivastava, 2017). Only the lowest bits of each bin are stored, so the similarity estimate is
corrected for random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starloom.defaults import SEED

_WORD_BITS = 64
_DIRECT_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``n_bins * bits`` bits. Only fingerprints with the same settings are comparable."""

    n_bins: int = 128
    bits: int = 8
    shingle_words: int = 5
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be a power of two up to 32")
        if (
            self.n_bins.bit_count() != 1
            or self.n_bins * self.bits < _WORD_BITS
            or self.shingle_words < 1
        ):
            raise ValueError(
                "n_bins must be a power of two that fills 64 bits or more, and shingle_words positive"
            )

    def with_fingerprint(
        self, df: DataFrame, text: str = "text", output: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace the column ``output`` with the fingerprint of the full ``text``, as an array of 64-bit words.

        Text is split on ASCII whitespace and words are compared exactly. A text shorter than a shingle counts as one
        shingle, so null, empty and blank texts share a fingerprint. Rows are processed independently without a
        shuffle: duplicates get the same result, other columns are preserved regardless of their names, and empty
        input produces empty output.
        """
        words = array_remove(split(coalesce(col(text), lit("")), r"[ \t-\r]"), "")
        # Each step references its input at least twice, which stops Spark inlining the previous step into its loop.
        result_df = df.select(struct("*").alias("row"), words.alias("value"))
        for step in (
            self._sorted_shingles,
            self._bin_minima,
            self._sparse_bins,
            self._densified,
            self._packed,
        ):
            result_df = result_df.select("row", step(col("value")).alias("value"))
        passthrough_columns = [
            col("row")[name].alias(name)
            for name in df.columns
            if name.lower() != output.lower()
        ]
        return result_df.select(*passthrough_columns, col("value").alias(output))

    def similarity(self, first: Column | str, second: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their fingerprints, clamped to [0, 1]."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def count_mismatches(left: Column, right: Column) -> Column:
            difference = left.bitwiseXOR(right)
            if self.bits == 1:
                return bit_count(difference)
            mismatch_bits = reduce(
                Column.bitwiseOR,
                [shiftrightunsigned(difference, shift) for shift in range(self.bits)],
            )
            return bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        mismatch_rate = (
            aggregate(
                zip_with(first, second, count_mismatches),
                lit(0),
                lambda acc, x: acc + x,
            )
            / self.n_bins
        )
        estimate = 1 - mismatch_rate / (1 - 2.0**-self.bits)
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _bin(self, value: Column) -> Column:
        """Return the bin index, which increases monotonically with the signed hash."""
        return (
            shiftright(value, _WORD_BITS + 1 - self.n_bins.bit_length())
            + self.n_bins // 2
        ).cast("int")

    def _sorted_shingles(self, words: Column) -> Column:
        n_shingles = greatest(size(words) - self.shingle_words + 1, lit(1))

        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                lit(self.seed),
                *[get(words, start + offset) for offset in range(self.shingle_words)]
            )

        return sort_array(transform(sequence(lit(0), n_shingles - 1), hash_shingle))

    def _bin_minima(self, hashes: Column) -> Column:
        return F.filter(
            hashes,
            lambda value, i: ~self._bin(value).eqNullSafe(
                self._bin(get(hashes, i - 1))
            ),
        )

    def _sparse_bins(self, minima: Column) -> Column:
        """Return ``[minima, bins]``, where ``bins`` ends at the last non-empty bin and has nulls for empty bins."""

        def pad_empty_bins(value: Column, i: Column) -> Column:
            gap = (
                self._bin(value) - coalesce(self._bin(get(minima, i - 1)), lit(-1)) - 1
            )
            return concat(array_repeat(lit(None).cast("bigint"), gap), array(value))

        return array(minima, flatten(transform(minima, pad_empty_bins)))

    def _densified(self, sparse: Column) -> Column:
        minima, bins = sparse[0], sparse[1]

        def fill_bin(bin_index: Column) -> Column:
            probes = [
                pmod(F.hash(bin_index, lit(attempt)), self.n_bins)
                for attempt in range(_DIRECT_PROBES)
            ]
            # If the direct probes all miss, fall back to probing every bin in hash order. With so few
            # non-empty bins, it is faster to rank them by that hash and take the first.
            ranked_bins = transform(
                minima,
                lambda value: struct(
                    xxhash64(bin_index, self._bin(value)), value.alias("v")
                ),
            )
            fill_value = coalesce(
                *[get(bins, probe) for probe in probes], array_min(ranked_bins)["v"]
            )
            # Rehash so that bins filled from the same source bin do not have correlated collisions.
            return coalesce(get(bins, bin_index), xxhash64(fill_value, bin_index))

        return transform(sequence(lit(0), lit(self.n_bins - 1)), fill_bin)

    def _packed(self, bins: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def pack_word(start: Column) -> Column:
            def append_bin(acc: Column, bin_index: Column) -> Column:
                return shiftleft(acc, self.bits).bitwiseOR(
                    get(bins, bin_index).bitwiseAND(2**self.bits - 1)
                )

            return aggregate(
                sequence(start, start + bins_per_word - 1),
                lit(0).cast("bigint"),
                append_bin,
            )

        return transform(
            sequence(lit(0), size(bins) - 1, lit(bins_per_word)), pack_word
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
