"""Detect credentials in text using known patterns and token efficiency.

A BPE vocabulary encodes natural language and code in long tokens, but needs nearly one token per
character for a random string. A long string with few characters per token is therefore reported as
a secret, unless it looks like a public digest or an identifier. No shuffle is needed.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterlake.llm.files import WorkerSingleton, read_vocabulary_file
from meterlake.llm.rows import unpack_rows, text_or_empty, pack_row

# Maps each kind to (regex, capture group of the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"

# Splits text before the BPE merges from a .tiktoken rank file are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Allowlist of strings that look random but are public: labelled digests, UUIDs, hex digests of
# standard lengths, and numbers or dates.
_NON_SECRET_PATTERN = re.compile(
    r"""(?<![a-z0-9])(?:
        (?:md5|sha1|sha224|sha256|sha384|sha512)-[a-z0-9+/]+=*
        | [0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}
        | (?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
        | [0-9]+(?:t[0-9]+z?)?
    )(?![a-z0-9])[/_-]?""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
# Labels that mark the following value as a digest, regardless of its encoding.
_DIGEST_LABEL = re.compile(
    r"(?:md5|sha-?[0-9]+|checksum|digest|etag|commit)[\"' :=]{1,5}\Z",
    re.ASCII | re.IGNORECASE,
)
_LABEL_LOOKBACK_CHARS = 16
# Patterns to split camel, snake or kebab case identifiers into words and check pronounceability.
_IDENTIFIER_PART = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{3,}(?![a-z])")
_SYLLABLES = re.compile(r"(?:[^aeiouy]{0,4}[aeiouy])+[^aeiouy]{0,4}", re.IGNORECASE)
_MULTI_LETTER_CONSONANT = re.compile(r"sch|[cpst]h", re.IGNORECASE)
_MIN_IDENTIFIER_COVERAGE = 0.85


@dataclass(frozen=True)
class TokenEfficiencyConfig:
    """Thresholds for detecting random strings by token efficiency.

    A string of at least `min_chars` is flagged if it averages below `chars_per_token`. With a
    50,000-token vocabulary, random Base64 averages about 1.3 and words average 2.5 or more. In
    shorter strings, rare words and abbreviations cause too many false positives.
    """

    min_chars: int = 16
    chars_per_token: float = 1.8


def find_secrets(
    docs: DataFrame,
    config: TokenEfficiencyConfig = TokenEfficiencyConfig(),
    ranks_path: str | None = None,
    text: str = "text",
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end) spans with end-exclusive code point offsets.

    Each kind in PATTERNS yields leftmost, non-overlapping matches. Other strings that look random
    under `config` are reported as RANDOM_KIND. An assignment's span covers only the value to mask,
    or starts at the keyword if `whole_matches` is set. Spans are sorted by start, then by kind in
    the order listed. `ranks_path` is the path to a .tiktoken file.

    Null or empty texts have no spans. Texts are never truncated, and duplicate rows get identical
    spans. An existing `secrets` column is replaced; all others pass through.
    """
    rank_file = read_vocabulary_file(ranks_path, "byte_bpe_50k.tiktoken")
    encoding = WorkerSingleton(docs.sparkSession, load_encoding, rank_file)
    spans_type = DataType.fromDDL("ARRAY<STRUCT<kind STRING, start LONG, end LONG>>")

    @F.arrow_udf(spans_type)
    def scan(texts: pa.Array) -> pa.Array:
        # Prefilter with Arrow's regex engine, which rules out most texts much faster than a
        # backtracking search.
        is_candidate = np.zeros(len(texts), bool)
        for pattern in (
            _run_pattern(config),
            *(entry[0] for entry in PATTERNS.values()),
        ):
            is_candidate |= pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )
        spans = [[]] * len(texts)
        for row in np.flatnonzero(is_candidate):
            spans[row] = find_secret_spans(
                texts[row].as_py(), encoding.get(), config, whole_matches
            )
        return pa.array(spans, to_arrow_type(spans_type))

    spans = scan.asNondeterministic()(F.make_valid_utf8(text_or_empty(text)))
    scanned_df = docs.select(pack_row(), spans.alias("secrets"))
    return unpack_rows(scanned_df, docs.columns, {"secrets": F.col("secrets")})


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace `secrets` in `text` with `mask`, merging overlapping spans. Nulls are preserved."""

    def mask_span(acc: Column, span: Column) -> Column:
        prefix = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        masked = F.when(
            span["start"] >= acc["end"], F.concat(acc["text"], prefix, F.lit(mask))
        )
        return F.struct(
            masked.otherwise(acc["text"]).alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        secrets,
        initial,
        mask_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )


def load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_secret_spans(
    text: str,
    encoding: tiktoken.Encoding,
    config: TokenEfficiencyConfig,
    whole_matches: bool = False,
) -> list[tuple[str, int, int]]:
    """Return the (kind, start, end) spans of the secrets in `text`, sorted by start."""
    spans = list(_find_pattern_spans(text, whole_matches))
    is_reported = np.zeros(len(text), bool)
    for _, start, end in spans:
        is_reported[start:end] = True
    for match in re.finditer(_run_pattern(config), text):
        start, end = match.span()
        digest_label = _DIGEST_LABEL.search(
            text, max(start - _LABEL_LOOKBACK_CHARS, 0), start
        )
        if not (digest_label or is_reported[start:end].all()) and _is_random(
            match[0], encoding, config
        ):
            spans.append((RANDOM_KIND, start, end))
    return sorted(spans, key=lambda span: span[1])


def _run_pattern(config: TokenEfficiencyConfig) -> str:
    return f"[A-Za-z0-9+/_-]{{{config.min_chars},}}={{0,2}}"


def _find_pattern_spans(
    text: str, whole_matches: bool
) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length:
                yield kind, *match.span(0 if whole_matches else group)


def _is_random(
    candidate: str, encoding: tiktoken.Encoding, config: TokenEfficiencyConfig
) -> bool:
    remainder = _NON_SECRET_PATTERN.sub("", candidate)
    if len(remainder) < config.min_chars or _is_identifier(remainder):
        return False
    # BPE merging is quadratic in the length of an unbroken string, so tokenize in chunks.
    chunks = (remainder[start : start + 512] for start in range(0, len(remainder), 512))
    n_tokens = sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
    return len(remainder) < config.chars_per_token * n_tokens


def _is_identifier(candidate: str) -> bool:
    """Return whether `candidate` is a pronounceable word or consists mostly of such words."""
    if _IDENTIFIER_PART.fullmatch(candidate):
        return bool(_SYLLABLES.fullmatch(_MULTI_LETTER_CONSONANT.sub("c", candidate)))
    pronounceable_chars = sum(
        len(part)
        for part in _IDENTIFIER_PART.findall(candidate)
        if _SYLLABLES.fullmatch(part)
    )
    return pronounceable_chars >= _MIN_IDENTIFIER_COVERAGE * sum(
        map(str.isalnum, candidate)
    )
