"""Regex- and entropy-based detection of credentials in text, using native Spark expressions.

A scan is a single projection: it needs no shuffle and no Python on the executors.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    concat,
    element_at,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# Character bigrams that are rare in words and identifiers but common in random strings. A lowercase letter
# followed by an uppercase one is a camelCase word boundary, so it does not count as a bigram.
_RARE_BIGRAM_PATTERN = "|".join(
    (
        r"(?![a-z][A-Z])(?i:(?!bb|cc|dd|ff|gg|mm|pp|zz|bj|ck|dg|mb|mp|pd|xc|xp)[bcdfgjkmpqvwxz](?=[bcdfgjkmpqvwxz]))",
        r"(?![a-z][A-Z])(?i:q(?=[aehilnorsty])|[jvz](?=[hlnrst])|x(?=[lnrs])|[hlrst](?=[jqx]))",
        r"(?!A[st]|By|Do|I[dfns]|No|O[fnr]|To|Up)[A-Z](?=[a-z][A-Z])",
        r"[A-Za-z](?=[0-9+])|[0-9+](?=[a-z]|[A-Z](?![a-z]{2}))",
    )
)
_NON_WORD_PATTERN = f"^(?:.*?(?:{_RARE_BIGRAM_PATTERN})){{2}}"


@dataclass(frozen=True)
class Rule:
    """A known secret format. A match of ``pattern`` counts if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` characters if any ``window`` consecutive ones reach ``min_bits`` of entropy.

    The run must also match the ``required`` pattern, which filters out ordinary words that reach the threshold.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    required: str = ""


@dataclass(frozen=True)
class AllowList:
    """High-entropy strings that are known false positives, matched by regex or by SHA-256 hex digest."""

    patterns: tuple[str, ...] = (
        r"^[0-9_/-]+$",
        f"^(?!{_NON_WORD_PATTERN})[A-Za-z_/-]+$",
        r"^sha(1|256|384|512)-",
        r"(?i)example|placeholder|changeme|abcdefgh|01234567|12345678",
    )
    sha256: tuple[str, ...] = ()

    def allows(self, candidate: Column) -> Column:
        """Return whether a candidate string is on the allow list."""
        is_allowed = (
            sha2(candidate, 256).isin(*self.sha256) if self.sha256 else lit(False)
        )
        for pattern in self.patterns:
            is_allowed = is_allowed | candidate.rlike(pattern)
        return is_allowed


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The first three thresholds are above the entropy of most words and identifiers, and below the mean for a random
# window. A short key has only one window, so the other thresholds are below nearly all random windows, and those
# classes rely on rare bigrams to filter out words.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=32, min_bits=3.0),
    CharacterClass(
        "entropy_alnum", string.ascii_letters + string.digits, window=20, min_bits=3.9
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/=_-",
        window=32,
        min_bits=4.3,
    ),
    CharacterClass(
        "entropy_lower",
        string.ascii_lowercase + string.digits,
        20,
        3.1,
        _NON_WORD_PATTERN,
    ),
    CharacterClass(
        "entropy_upper",
        string.ascii_uppercase + string.digits,
        20,
        3.1,
        _NON_WORD_PATTERN,
    ),
    CharacterClass(
        "entropy_base64_short",
        string.ascii_letters + string.digits + "+/=_-",
        20,
        3.5,
        _NON_WORD_PATTERN,
    ),
)

_SCAN_CHUNK = 256


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Add or replace the ``secrets`` column with the spans ``(kind, start, end, bits)`` detected in ``text``.

    Each rule yields its leftmost, non-overlapping full matches. Each character class yields every maximal
    high-entropy run of its alphabet that is not in ``allowed``, with its peak entropy as ``bits``. The allow
    list never suppresses a rule match. Spans are sorted by start, then by the order of rules and classes.

    Rows are scanned independently and all are preserved, including duplicates and rows with a null id. Null or
    empty text yields no spans.
    """
    text = coalesce("text", lit(""))
    findings = [_find_rule_spans(text, rule, index) for index, rule in enumerate(rules)]
    if classes:
        spans = [
            _find_high_entropy_spans(text, char_class, allowed, index)
            for index, char_class in enumerate(classes, len(rules))
        ]
        findings.append(
            when(_has_long_run(text, classes), concat(*spans)).otherwise(array())
        )
    kinds = lit([detector.kind for detector in (*rules, *classes)])

    def label_span(span: Column) -> Column:
        return struct(
            kinds[span["number"]].alias("kind"),
            *[span[n].alias(n) for n in ("start", "end", "bits")],
        )

    return docs.withColumn(
        "secrets", transform(sort_array(concat(*findings)), label_span)
    )


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all full windows of a ``char_class`` run.

    The entropy of a window is ``log2(w) - sum(c * log2(c)) / w`` over its character counts ``c``. Sliding the
    window changes only two counts, so the sum is updated incrementally instead of being recomputed.
    """
    terms = [
        count * math.log2(count) if count else 0.0
        for count in range(char_class.window + 2)
    ]
    deltas = lit([after - before for before, after in zip(terms, terms[1:])])

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        decrement = when(leaving >= 0, deltas[counts[leaving] - 1]).otherwise(0.0)
        total = state["total"] + when(entering == leaving, 0.0).otherwise(
            deltas[counts[entering]] - decrement
        )
        new_counts = transform(
            counts,
            lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        min_total = when(step["is_full"], least(state["lowest"], total))
        return struct(
            new_counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def build_steps(symbols: Column) -> Column:
        def build_step(symbol: Column, index: Column) -> Column:
            leaving = coalesce(get(symbols, index - char_class.window), lit(-1))
            is_full = index >= char_class.window - 1
            return struct(
                symbol.alias("entering"),
                leaving.alias("leaving"),
                is_full.alias("is_full"),
            )

        return transform(symbols, build_step)

    initial_state = struct(
        array_repeat(lit(0), len(char_class.alphabet)).alias("counts"),
        lit(0.0).alias("total"),
        lit(None).cast("double").alias("lowest"),
    )
    symbols = transform(
        split(candidate, ""),
        lambda character: instr(lit(char_class.alphabet), character) - 1,
    )
    return (
        math.log2(char_class.window)
        - aggregate(_let(symbols, build_steps), initial_state, slide_window)["lowest"]
        / char_class.window
    )


def _find_rule_spans(text: Column, rule: Rule, detector_id: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        captured = (
            regexp_extract(match["value"], rule.pattern, rule.group)
            if rule.group
            else match["value"]
        )
        return length(captured) >= rule.min_length

    matches = F.filter(_find_matches(text, rule.pattern), is_long_enough)
    return transform(
        matches, lambda match: _make_span(match, detector_id, lit(None).cast("double"))
    )


def _has_long_run(text: Column, classes: Sequence[CharacterClass]) -> Column:
    """Check in one pass whether any class could fill a window, so most texts can skip the per-class scans."""
    alphabet = "".join(c.alphabet for c in classes)
    window = min(c.window for c in classes)
    return text.rlike(f"{_alphabet_to_pattern(alphabet)}{{{window}}}")


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allowed: AllowList, detector_id: int
) -> Column:
    runs = _find_matches(
        text, f"{_alphabet_to_pattern(char_class.alphabet)}{{{char_class.window},}}"
    )
    candidates = F.filter(
        runs,
        lambda match: match["value"].rlike(char_class.required)
        & ~allowed.allows(match["value"]),
    )
    spans = transform(
        candidates,
        lambda match: _make_span(
            match, detector_id, peak_entropy(match["value"], char_class)
        ),
    )
    return F.filter(spans, lambda span: F.round(span["bits"], 9) >= char_class.min_bits)


def _alphabet_to_pattern(alphabet: str) -> str:
    """Convert an alphabet to a regex character class of ranges, which match much faster than single characters."""
    codes = {ord(character) for character in alphabet}
    starts, ends = (
        sorted(code for code in codes if code + step not in codes) for step in (-1, 1)
    )
    return (
        "["
        + "".join(
            f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in zip(starts, ends)
        )
        + "]"
    )


def _make_span(match: Column, detector_id: int, bits: Column) -> Column:
    start = match["end"] - length(match["value"])
    return struct(
        start.alias("start"),
        lit(detector_id).alias("number"),
        match["end"].alias("end"),
        bits.alias("bits"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return all regex matches as ``(value, end)`` structs, deriving their offsets from the gaps between them."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = _cumulative_sum(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        pairs = zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, pairs).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _cumulative_sum(numbers: Column) -> Column:
    """Return the running totals of a non-empty array. Each append copies the array, so totals are added in chunks."""

    def append_chunk(totals: Column, chunk: Column) -> Column:
        carry = F.slice(totals, -1, 1)
        chunk_totals = aggregate(
            chunk, carry, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )
        return concat(totals, F.slice(chunk_totals, 2, _SCAN_CHUNK))

    def compute_totals(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_SCAN_CHUNK))
        chunks = transform(starts, lambda start: F.slice(values, start, _SCAN_CHUNK))
        return F.slice(aggregate(chunks, array(lit(0)), append_chunk), 2, size(values))

    return _let(numbers, compute_totals)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; inside a lambda, Spark would re-evaluate it on every use."""
    return transform(array(value), lambda bound: body(bound))[0]
