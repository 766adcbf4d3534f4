"""Compact document fingerprints using one-permutation MinHash and built-in Spark expressions.

Each word shingle is hashed once. The hash's top bits select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). An empty bin is filled from the first non-empty bin in its own
probe sequence (optimal densification; Shrivastava, 2017). Only each bin's lowest bits are stored,
and the estimate corrects for random collisions (b-bit MinHash; Li and König, 2010).

A fingerprint is a per-row expression, so it is computed in the scan stage without a shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.rows import WORD_PATTERN, let, quoted_col, unpack_rows, pack_row

_DIRECT_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Builds MinHash fingerprints with `bins` values of `bits` bits each.

    Fingerprints are only comparable if they were built with the same settings.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32) or self.shingle_words < 1:
            raise ValueError(
                "bits must be a power of two up to 32, and shingle_words positive"
            )
        if self.bins & (self.bins - 1) or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two that fills at least 64 bits")

    def fingerprint(self, text: Column) -> Column:
        """Compute a case-insensitive fingerprint of the full text, packed into a BIGINT array.

        A text shorter than a shingle is treated as one shingle. All texts without words, including
        null, share one fingerprint that differs from all others.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
        )
        hashes = F.sort_array(let(words, self._shingle_hashes))
        return let(let(let(hashes, self._bin_minima), self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = F.lit(int.from_bytes(lowest_bits.to_bytes(8, "big"), "big", signed=True))

        def add_mismatches(acc: Column, difference: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(difference, shift) for shift in range(self.bits)
            )
            mismatch_bits = reduce(lambda a, b: a.bitwiseOR(b), shifted)
            return acc + F.bit_count(mismatch_bits.bitwiseAND(mask))

        differences = F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        match_rate = 1 - F.aggregate(differences, F.lit(0), add_mismatches) / self.bins
        collision_prob = 2.0**-self.bits
        return F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )

    def _bin(self, value: Column) -> Column:
        """Map a signed hash to its bin. The mapping is monotonic, so sorted hashes group by bin."""
        return (F.shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                F.get(words, start + offset) for offset in range(self.shingle_words)
            )
            return F.xxhash64(F.lit(self.seed), *shingle)

        last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, i: (i == 0)
            | (self._bin(value) != self._bin(F.get(sorted_hashes, i - 1))),
        )

    def _densified(self, minima: Column) -> Column:
        """Return one hash per bin, filling empty bins from the sorted minima of non-empty ones."""

        def prepend_empty_bins(value: Column, i: Column) -> Column:
            gap = (
                self._bin(value)
                - F.coalesce(self._bin(F.get(minima, i - 1)), F.lit(-1))
                - 1
            )
            return F.concat(
                F.array_repeat(F.lit(None).cast("long"), gap), F.array(value)
            )

        def get_bin_value(slots: Column, bin_index: Column) -> Column:
            probes = (
                F.get(slots, self._bin(F.xxhash64(bin_index, F.lit(-attempt))))
                for attempt in range(1, _DIRECT_PROBES + 1)
            )
            # After the direct probes, the sequence visits all bins in hash order. Ranking only the
            # non-empty bins finds the first hit, so probing terminates even for very sparse input.
            ranked = F.transform(
                minima,
                lambda value: F.struct(
                    F.xxhash64(bin_index, self._bin(value)), value.alias("value")
                ),
            )
            # Rehash the copied value with the bin index. Otherwise all bins of a short text would
            # share the same low bits, and one random collision would make them all match.
            fill_value = F.xxhash64(
                bin_index, F.coalesce(*probes, F.array_min(ranked)["value"])
            )
            return F.coalesce(F.get(slots, bin_index), fill_value)

        bin_indices = F.sequence(F.lit(0), F.lit(self.bins - 1))
        return let(
            F.flatten(F.transform(minima, prepend_empty_bins)),
            lambda slots: F.transform(
                bin_indices, lambda bin_index: get_bin_value(slots, bin_index)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(acc: Column, value: Column) -> Column:
            return F.shiftleft(acc, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_long)),
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_long),
                F.lit(0).cast("long"),
                append_bits,
            ),
        )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a fixed-length lowercase hexadecimal string."""
    digits = F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def add_fingerprints(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    text_col: str = "text",
) -> DataFrame:
    """Add a `fingerprint` column, replacing any existing column with that name.

    Texts are never truncated, null is treated as empty, and identical texts get the same value.
    Other columns and duplicate rows are preserved. Empty input returns an empty DataFrame.
    """
    packed_df = docs.select(pack_row(), quoted_col(text_col).alias("text"))
    return unpack_rows(
        packed_df,
        docs.columns,
        {"fingerprint": fingerprinter.fingerprint(F.col("text"))},
    )
