"""Quality filters that reject short, repetitive and symbol-heavy documents.

Repetition is measured as coverage: the fraction of a text's word characters that fall inside
duplicated word n-grams or lines. N-grams are compared by 64-bit rolling hashes. Each document is
evaluated within its input partition, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.llm import arrays
from meterlake.llm.rows import quoted_col, unpack_rows, pack_row

SYMBOLS = b"#*$%&|<>"

_WINDOW_WORDS = 3
_NEWLINE = 0x0A


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document passes if it has at least `min_words` and exceeds no limit.

    `max_ngram_coverage` is keyed by n-gram length. N-gram coverage includes first occurrences, so
    the limits allow for a short page that repeats its header as its footer.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.60, 5: 0.50, 7: 0.45, 10: 0.40}
    )
    max_line_coverage: float = 0.30
    max_symbols_per_word: float = 0.10

    def __post_init__(self) -> None:
        if any(length < 2 for length in self.max_ngram_coverage):
            raise ValueError("an n-gram has at least two words")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics to each document, along with pass/fail flags based on `rules`.

    n_words, word_chars   number of words, and of code points in them
    n_symbols             number of characters that are in SYMBOLS
    n_dup_lines           number of non-blank lines that duplicate an earlier line
    n_repeat_words        number of words in trigrams that occur more than once
    dup_<n>gram_coverage  fraction of word_chars in n-grams that occur more than once
    dup_line_coverage     fraction of word_chars in the lines counted by n_dup_lines
    base_failed           true if there are too few words or too many repeated words
    kept                  true if the document passes every rule

    Null or empty texts get zero metrics and fail the minimum word count. Texts are never truncated,
    and duplicate rows get identical results. Input columns with these names are replaced; all
    others pass through.
    """
    schema = StructType.fromDDL(
        "n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG, "
        + "".join(f"dup_{n}gram_coverage DOUBLE, " for n in rules.max_ngram_coverage)
        + "dup_line_coverage DOUBLE, base_failed BOOLEAN, kept BOOLEAN"
    )

    @F.arrow_udf(schema)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = [
            _compute_quality_metrics(texts[rows], rules)
            for rows in arrays.slice_by_bytes(texts)
        ]
        columns = [
            np.concatenate([batch[name] for batch in batches]) for name in schema.names
        ]
        return pa.StructArray.from_arrays(columns, schema.names)

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    metrics_df = docs.select(
        pack_row(),
        compute_metrics.asNondeterministic()(quoted_col(text)).alias("measures"),
    )
    return unpack_rows(
        metrics_df,
        docs.columns,
        {name: F.col("measures")[name] for name in schema.names},
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their columns unchanged."""
    metrics_df = evaluate_quality(
        docs.select(pack_row(), quoted_col(text).alias("text")), rules
    )
    return metrics_df.filter("kept").select("row.*")


def _compute_quality_metrics(
    texts: pa.Array, rules: QualityRules
) -> dict[str, np.ndarray]:
    data, bounds = arrays.flatten(texts)
    words = arrays.find_words(data, bounds)
    word_to_text = arrays.parent_indices(words.bounds)
    n_words = np.diff(words.bounds)
    word_chars = np.diff(arrays.lengths_to_bounds(words.chars)[words.bounds])

    def compute_coverage(word_mask: np.ndarray) -> np.ndarray:
        covered_chars = np.bincount(
            word_to_text[word_mask], words.chars[word_mask], len(texts)
        )
        return covered_chars / np.maximum(word_chars, 1)

    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    n_symbols = np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), bounds))
    n_dup_lines, in_dup_line = _find_duplicate_lines(data, bounds, words)
    ngram_masks = dict(
        _find_repeated_ngrams(
            words, word_to_text, {_WINDOW_WORDS, *rules.max_ngram_coverage}
        )
    )
    n_repeat_words = np.bincount(
        word_to_text[ngram_masks[_WINDOW_WORDS]], minlength=len(texts)
    )
    coverages = {
        f"dup_{n}gram_coverage": compute_coverage(ngram_masks[n])
        for n in rules.max_ngram_coverage
    }
    coverages["dup_line_coverage"] = compute_coverage(in_dup_line)

    base_failed = n_words < rules.min_words
    base_failed |= 100 * n_repeat_words > rules.max_repeat_word_percent * n_words
    passed = ~base_failed & (n_symbols <= rules.max_symbols_per_word * n_words)
    thresholds = [*rules.max_ngram_coverage.values(), rules.max_line_coverage]
    for coverage, threshold in zip(coverages.values(), thresholds, strict=True):
        passed &= coverage <= threshold
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        **coverages,
        "base_failed": base_failed,
        "kept": passed,
    }


def _find_repeated_ngrams(
    words: arrays.Words, word_to_text: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with a mask of the words in n-grams that repeat within their text.

    An n-gram can repeat only if its first n - 1 words do, so each step extends only the remaining
    candidates' hashes by one word. Hashes are seeded with the text index to prevent matches across
    texts.
    """
    starts = np.arange(len(word_to_text))
    remaining_words = words.bounds[1:][word_to_text] - starts
    hashes = arrays.mix64(word_to_text) + words.hashes
    for length in range(2, max(lengths) + 1):
        in_bounds = remaining_words[starts] >= length
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * arrays.GOLDEN_RATIO_64
            + words.hashes[starts + length - 1]
        )
        order = np.argsort(hashes)
        ties = np.flatnonzero(np.diff(hashes[order]) == 0)
        is_duplicate = np.zeros(len(starts), bool)
        is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
        starts = starts[is_duplicate]
        hashes = hashes[is_duplicate]
        if length in lengths:
            word_mask = np.zeros(len(word_to_text), bool)
            for offset in range(length):
                word_mask[starts + offset] = True
            yield length, word_mask


def _find_duplicate_lines(
    data: np.ndarray, bounds: np.ndarray, words: arrays.Words
) -> tuple[np.ndarray, np.ndarray]:
    """Find non-blank lines that duplicate an earlier line of the same text.

    Return the count per text and a mask of the words in those lines.
    """
    is_break = data == _NEWLINE
    breaks = np.flatnonzero(is_break)
    line_bounds = np.union1d(bounds, breaks + 1)
    lines = arrays.to_binary_array(
        data[~is_break], line_bounds - np.searchsorted(breaks, line_bounds)
    )
    line_to_text = np.searchsorted(bounds, line_bounds[:-1], "right") - 1
    word_counts = np.diff(np.searchsorted(words.starts, line_bounds))
    _, first_indices = np.unique(
        line_to_text * len(lines) + arrays.distinct(lines)[1], return_index=True
    )
    is_duplicate = word_counts > 0
    is_duplicate[first_indices] = False
    counts = np.bincount(line_to_text[is_duplicate], minlength=len(bounds) - 1)
    return counts, np.repeat(is_duplicate, word_counts)
