"""Finding and redacting credentials with built-in functions, row by row and without a shuffle.

Patterns find secrets of a known shape. Beyond those, any long run of one character class is a
candidate, and is a secret if some window of it has high Shannon entropy and no entry of the
allow-list explains it. The allow-list never suppresses what a pattern found.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    get,
    greatest,
    instr,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from policymart.llm.support.columns import bind, prefix_scan, text_or_empty, with_text

PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class Pattern:
    """A known shape. The secret is ``group``, which ends the match, if it is long enough."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Runs of ``alphabet`` are suspect if ``window`` characters reach ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

# A random window averages 3.5, 3.8 and 4.2 bits in these classes; words and numbers stay lower.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 24, 3.1),
    EntropyRule("entropy_base32", string.ascii_uppercase + "234567", 20, 3.5),
    EntropyRule(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Candidates that look random but are harmless, as expressions that are searched within them.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]{1,4}+(?![0-9A-Za-z])|[/_+-])++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i:example|placeholder|changeme|xxxxxx)",
    r"(?i:abcdefgh|01234567|12345678)",
)


@dataclass(frozen=True)
class Scanner:
    """What to look for.

    The default allow-list holds plain numbers, identifiers and paths made of words, UUIDs,
    integrity hashes, placeholders and counting sequences. With ``whole_matches``, a pattern's span
    is all that it matched, such as ``token=abcdef``, and not only the secret at its end.
    """

    patterns: Sequence[Pattern] = PATTERNS
    classes: Sequence[EntropyRule] = ENTROPY_RULES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: Column) -> Column:
        """An array of ``start``, ``end`` and ``kind``, by start and then by kind as listed.

        Positions count code points from 0, end exclusive. Spans of one kind never overlap. An
        entropy span is left out if a pattern or an earlier class gives the very same one.
        """
        kinds = lit([finder.kind for finder in (*self.patterns, *self.classes)])
        found = [
            _pattern_spans(text, pattern, n, self.whole_matches)
            for n, pattern in enumerate(self.patterns)
        ]

        def named(ordered: Column) -> Column:
            def is_new(span: Column, at: Column) -> Column:
                reach = F.least(at, size(kinds))
                return (span.rank < len(self.patterns)) | ~exists(
                    F.slice(ordered, at - reach + 1, reach),
                    lambda earlier: (earlier.start == span.start)
                    & (earlier.end == span.end),
                )

            return transform(
                F.filter(ordered, is_new),
                lambda span: span.withField("kind", kinds[span.rank]).dropFields(
                    "rank"
                ),
            )

        return bind(sort_array(concat(*found, *self._entropy_spans(text))), named)

    def _entropy_spans(self, text: Column) -> list[Column]:
        """One cheap search for a long run of any class spares most texts the classes' own."""
        if not self.classes:
            return []
        any_run = _alphabet_run_regex(
            "".join(chars.alphabet for chars in self.classes),
            min(chars.window for chars in self.classes),
        )
        spans = [
            _class_spans(text, chars, self.allow_list, len(self.patterns) + n)
            for n, chars in enumerate(self.classes)
        ]
        return [when(text.rlike(any_run), concat(*spans)).otherwise(array())]


def find_secrets(docs: DataFrame, scanner: Scanner = Scanner()) -> DataFrame:
    """``doc_id`` and the ``Scanner.spans`` of every row as ``secrets``. A null text has none."""
    spans = explode(array(scanner.spans(text_or_empty())))
    return docs.select("doc_id", spans.alias("secrets"))


def redact_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), placeholder: str = PLACEHOLDER
) -> DataFrame:
    """All rows, with each stretch of overlapping or touching secrets replaced by a placeholder.

    Texts without secrets, and null ones, stay as they are.
    """

    def redact(spans: Column) -> Column:
        cleaned = bind(
            split("text", ""), lambda chars: _redact_spans(chars, spans, placeholder)
        )
        return when(size(spans) > 0, cleaned).otherwise(col("text"))

    return with_text(docs, bind(scanner.spans(text_or_empty()), redact))


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """The highest Shannon entropy in bits of any ``window`` characters of a long enough string.

    The entropy is log2(window) - mass / window, where the mass is the sum of c * log2(c) over the
    character counts. As the window slides, two counts change and the mass is adjusted by them.
    """
    masses = [count * math.log2(max(count, 1)) for count in range(window + 2)]
    gain_from = lit([more - less for less, more in zip(masses, masses[1:])])

    def state(counts: Column, mass: Column, least: Column) -> Column:
        return struct(counts.alias("counts"), mass.alias("mass"), least.alias("least"))

    def least_mass(codes: Column) -> Column:
        def slide(last: Column, at: Column) -> Column:
            entering = codes[at]
            leaving = coalesce(get(codes, at - window), lit(-1))
            lost = when(leaving >= 0, gain_from[last.counts[leaving] - 1]).otherwise(
                0.0
            )
            gained = gain_from[
                last.counts[entering] - (entering == leaving).cast("int")
            ]
            counts = transform(
                last.counts,
                lambda n, code: n
                + (code == entering).cast("int")
                - (code == leaving).cast("int"),
            )
            mass = last.mass + gained - lost
            return state(
                counts, mass, F.least(last.least, when(at >= window - 1, mass))
            )

        empty = state(array_repeat(lit(0), len(alphabet)), lit(0.0), lit(math.inf))
        return aggregate(sequence(lit(0), size(codes) - 1), empty, slide).least

    codes = transform(split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1)
    return math.log2(window) - bind(codes, least_mass) / window


def _alphabet_run_regex(alphabet: str, length: int) -> str:
    """An expression for whole runs of the alphabet. Ranges match much faster than lists."""
    codes = {ord(char) for char in alphabet}
    firsts = sorted(code for code in codes if code - 1 not in codes)
    lasts = sorted(code for code in codes if code + 1 not in codes)
    spans = sorted(zip(firsts, lasts), reverse=True)
    chars = "".join(
        f"{re.escape(chr(first))}-{re.escape(chr(last))}" for first, last in spans
    )
    return f"[{chars}]{{{length},}}"


def _find_matches(text: Column, regex: str, group: int = 0) -> Column:
    """Per non-overlapping match: a group's ``value``, the ``whole`` match and its ``end``."""

    def located(values: Column) -> Column:
        wholes = regexp_extract_all(text, lit(regex), 0) if group else values
        gaps = F.slice(split(text, regex), 1, size(values))
        strides = zip_with(
            gaps, wholes, lambda gap, whole: F.length(gap) + F.length(whole)
        )
        ends = when(size(values) > 0, prefix_scan(strides, add)).otherwise(array())
        zipped = arrays_zip(values, wholes, ends)
        return zipped.cast("array<struct<value:string,whole:string,end:int>>")

    return bind(regexp_extract_all(text, lit(regex), group), located)


def _as_spans(matches: Column, rank: int, whole: bool = False) -> Column:
    return transform(
        matches,
        lambda match: struct(
            (match.end - F.length(match.whole if whole else match.value)).alias(
                "start"
            ),
            lit(rank).alias("rank"),
            match.end.alias("end"),
        ),
    )


def _pattern_spans(text: Column, pattern: Pattern, rank: int, whole: bool) -> Column:
    matches = _find_matches(text, pattern.regex, pattern.group)
    long_enough = F.filter(matches, lambda it: F.length(it.value) >= pattern.min_length)
    return _as_spans(long_enough, rank, whole)


def _class_spans(
    text: Column, chars: EntropyRule, allowed: Sequence[str], rank: int
) -> Column:
    def is_secret(match: Column) -> Column:
        is_allowed = match.value.rlike("|".join(allowed)) if allowed else lit(False)
        entropy = peak_entropy(match.value, chars.alphabet, chars.window)
        return ~is_allowed & (entropy >= chars.min_bits)

    candidates = _find_matches(text, _alphabet_run_regex(chars.alphabet, chars.window))
    return _as_spans(F.filter(candidates, is_secret), rank)


def _redact_spans(chars: Column, spans: Column, placeholder: str) -> Column:
    """The characters joined again, with a placeholder for each stretch that the spans cover."""

    def between(start: Column, end: Column) -> Column:
        return array_join(F.slice(chars, start + 1, end - start), "")

    def rebuild(covered_to: Column) -> Column:
        def lead_in(span: Column, at: Column) -> Column:
            done = coalesce(get(covered_to, at - 1), lit(0))
            opening = concat(between(done, span.start), lit(placeholder))
            return when((at == 0) | (span.start > done), opening)

        rest = between(element_at(covered_to, -1), size(chars))
        return concat_ws("", transform(spans, lead_in), rest)

    return bind(prefix_scan(transform(spans, lambda span: span.end), greatest), rebuild)
