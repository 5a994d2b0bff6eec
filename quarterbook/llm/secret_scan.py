"""Detect secrets with regex rules and Shannon entropy, using only column expressions."""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.batches import sanitized_text, with_struct_fields
from quarterbook.llm.spans import let, mask_spans, find_match_spans


class SecretRule(NamedTuple):
    """A rule that flags matches of ``pattern`` as ``kind`` if they also match regex ``check``."""

    kind: str
    pattern: str
    check: str = ""


class CharacterClass(NamedTuple):
    """An ``alphabet`` and its window entropy threshold, ``min_bits``, in bits per character."""

    kind: str
    alphabet: str
    min_bits: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        check=r"""\A[^:=]*+[:=] *+["']?+.{6}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

ENTROPY_WINDOW = 20
CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{ENTROPY_WINDOW},}}"

# A candidate is assigned to the first class whose alphabet contains all of its characters. About
# 95% of random windows drawn from a class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base36", string.digits + string.ascii_uppercase, 3.5),
    CharacterClass("entropy_base36", string.digits + string.ascii_lowercase, 3.5),
    CharacterClass(
        "entropy_base64", string.digits + string.ascii_letters + "+/_-", 3.75
    ),
)

# Known false positives: candidates that are entirely a number, word, multi-word identifier or UUID,
# and placeholders anywhere in a candidate.
ALLOW_LIST = (
    r"\A[0-9+/_-]+\z",
    r"\A(?:[a-z+/_-]+|[A-Z+/_-]+)\z",
    r"\A(?:[A-Z]{0,4}+[a-z]{2,}+|[/_-])++[0-9]{0,4}\z",
    r"\A[/_-]*+(?:(?:[A-Za-z][a-z]*+[0-9]?|[A-Z]++[0-9]?|[0-9]++)(?:[/_-]++|\z))++\z",
    r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    r"(?i)example|placeholder|changeme|x{6,}|abcdefgh|01234567",
)

MASK = "[SECRET]"

# Sums of c * log2(c) use fixed-point integers so rounding error does not accumulate over a string.
_FIXED_POINT_SCALE = 2**32
_ENTROPY_TERMS = [
    round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
    for count in range(ENTROPY_WINDOW + 2)
]
_ENTROPY_TERM_DELTAS = [
    next_term - term for term, next_term in zip(_ENTROPY_TERMS, _ENTROPY_TERMS[1:])
]


def max_window_entropy(candidate: Column, alphabet: Column) -> Column:
    """Return the maximum Shannon entropy over a sliding window, in bits per character.

    For character counts c, the entropy is log2(ENTROPY_WINDOW) - sum(c * log2(c)) / ENTROPY_WINDOW.
    Each step changes two counts, so the sum is updated incrementally with two table lookups. The
    candidate must be at least ``ENTROPY_WINDOW`` characters long.
    """
    term_deltas = F.lit(_ENTROPY_TERM_DELTAS).cast("array<long>")

    def make_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("mass"), min_sum.alias("least")
        )

    def build_steps(symbols: Column) -> Column:
        outgoing = F.slice(
            F.concat(F.array_repeat(F.lit(-1), ENTROPY_WINDOW), symbols),
            1,
            F.size(symbols),
        )
        return F.zip_with(
            symbols,
            outgoing,
            lambda new, old: F.struct(new.alias("new"), old.alias("old")),
        )

    def slide_window(window: Column, step: Column) -> Column:
        is_full = step.old >= 0
        counts = F.transform(
            window.counts,
            lambda count, i: count
            + (i == step.new).cast("int")
            - (i == step.old).cast("int"),
        )
        decrement = F.when(is_full, term_deltas[window.counts[step.old] - 1]).otherwise(
            0
        )
        delta = F.when(
            step.new != step.old, term_deltas[window.counts[step.new]] - decrement
        ).otherwise(0)
        min_sum = F.least(window.least, F.when(is_full, window.mass))
        return make_state(counts, window.mass + delta, min_sum)

    null_long = F.lit(None).cast("long")
    initial_state = make_state(
        F.array_repeat(F.lit(0), F.length(alphabet)), F.lit(0).cast("long"), null_long
    )
    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(alphabet, char) - 1
    )
    min_sum = F.aggregate(
        let(symbols, build_steps),
        initial_state,
        slide_window,
        lambda acc: F.least(acc.least, acc.mass),
    )
    return math.log2(ENTROPY_WINDOW) - min_sum / (ENTROPY_WINDOW * _FIXED_POINT_SCALE)


def _make_secret(match: Column, rank: int, kind: Column, bits: Column) -> Column:
    fields = {"start": match.start, "rank": F.lit(rank), "end": match.end, "kind": kind}
    return F.struct(
        *(value.alias(name) for name, value in (fields | {"bits": bits}).items())
    )


def _find_by_rule(text: Column, rule: SecretRule, rank: int) -> Column:
    matches = F.filter(
        find_match_spans(text, rule.pattern),
        lambda match: match.value.rlike(rule.check),
    )
    null_bits = F.lit(None).cast("double")
    return F.transform(
        matches, lambda match: _make_secret(match, rank, F.lit(rule.kind), null_bits)
    )


def _classify_candidate(candidate: Column) -> Column:
    def match_class(character_class: CharacterClass) -> Column:
        fields = (
            F.lit(value).alias(name)
            for name, value in character_class._asdict().items()
        )
        return F.when(
            F.translate(candidate, character_class.alphabet, "") == "",
            F.struct(*fields),
        )

    return F.coalesce(*map(match_class, CHARACTER_CLASSES))


def _find_by_entropy(text: Column, allow_list: Sequence[str], rank: int) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def split_on_allow_list(match: Column) -> Column:
        pieces = F.filter(
            F.split(match.value, allow_pattern),
            lambda piece: F.length(piece) >= ENTROPY_WINDOW,
        )
        return match.withField("pieces", pieces)

    def evaluate_candidate(match: Column) -> Column:
        def apply_threshold(character_class: Column) -> Column:
            entropies = F.transform(
                match.pieces,
                lambda piece: max_window_entropy(piece, character_class.alphabet),
            )
            return let(
                F.array_max(entropies),
                lambda bits: F.when(
                    bits >= character_class.min_bits,
                    _make_secret(match, rank, character_class.kind, bits),
                ),
            )

        return F.when(
            F.size(match.pieces) > 0,
            let(_classify_candidate(match.value), apply_threshold),
        )

    candidates = F.transform(
        find_match_spans(text, CANDIDATE_PATTERN), split_on_allow_list
    )
    return F.array_compact(F.transform(candidates, evaluate_candidate))


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
    mask: str = MASK,
) -> DataFrame:
    """Add ``secrets`` and ``redacted_text`` columns to each document, without a shuffle.

    Each secret has a ``kind``, a ``start`` and an ``end``. ``rules`` detect known formats. Other
    secrets are runs of key characters in which a sliding window reaches the entropy threshold of
    their character class; their entropy is reported as ``bits``. An ``allow_list`` match suppresses
    only the windows that overlap it, so a pattern must match an entire run to exempt all of it.
    Rule matches are never suppressed.

    Secrets are sorted by start, with ties broken by rule order and entropy matches last. They may
    overlap; ``redacted_text`` has one ``mask`` for each contiguous range that they cover.

    Null or empty text yields no secrets and an empty ``redacted_text``. Long texts are scanned in
    full, duplicate rows get identical results, empty input returns an empty DataFrame, and existing
    columns with the same names are overwritten.
    """

    def find_secrets(text: Column) -> Column:
        rule_matches = (
            _find_by_rule(text, rule, rank) for rank, rule in enumerate(rules)
        )
        secrets = F.sort_array(
            F.concat(*rule_matches, _find_by_entropy(text, allow_list, len(rules)))
        )
        return F.transform(secrets, lambda secret: secret.dropFields("rank"))

    scanned_df = with_struct_fields(
        documents, F.struct(let(sanitized_text(), find_secrets).alias("secrets"))
    )
    return scanned_df.withColumn(
        "redacted_text", mask_spans(sanitized_text(), F.col("secrets"), mask)
    )
