"""Detect and redact PII using only Spark SQL functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words raise or
lower each span's score. The patterns are possessive and start only at the beginning of a run, so matching takes linear
time and cannot overflow the stack, regardless of text length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.llm.text import sanitised_text

MIN_SCORE = 0.5
CONTEXT_BONUS, CONTEXT_PENALTY = 0.35, 0.25
CHARS_BEFORE, CHARS_AFTER = 40, 20

# Context words suggesting that a number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "release",
    "serial",
    "sku",
    "tracking",
    "version",
)

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_STRIDE = 128


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would re-evaluate it at each reference in a lambda."""
    return F.transform(F.array(value), func)[0]


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits has a valid Luhn check digit."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return _total(terms) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Return whether an uppercase alphanumeric account number has valid ISO 7064 check digits at positions 3 and 4."""
    rotated = F.split(
        F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4))), ""
    )
    values = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )
    return remainder == 1


def _is_card(span: Column) -> Column:
    return F.when(
        F.length(_extract_digits(span)) <= 19, passes_luhn(_extract_digits(span))
    ).otherwise(False)


def _is_iban(span: Column) -> Column:
    account = F.replace(span, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one type of PII.

    Matches of ``pattern`` that fail ``is_valid`` are dropped, without a retry. Valid matches start at ``score``, which
    is raised near a ``context`` word and lowered near one of ``NON_PII_CONTEXT_WORDS``. ``cue`` is a cheap prefilter
    pattern: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    cue: str
    score: float
    context: Sequence[str]
    is_valid: Callable[[Column], Column] = lambda span: F.lit(True)


_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
    "téléphone",
    "teléfono",
)

# The first four meet MIN_SCORE even with the context penalty; the last two need the context bonus to reach it.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="@",
        score=0.9,
        context=("contact", "correo", "courriel", "email", "mail", "write"),
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cue=r"[0-9]\.[0-9]",
        score=0.8,
        context=("address", "client", "host", "ip", "server"),
        is_valid=lambda span: span.rlike(
            rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
        ),
    ),
    Recogniser(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        cue="[0-9]",
        score=0.8,
        context=(
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "kreditkarte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
        is_valid=_is_card,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cue=r"\+",
        score=0.8,
        context=_PHONE_CONTEXT_WORDS,
        is_valid=lambda span: F.length(_extract_digits(span)).between(10, 15),
    ),
    Recogniser(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        cue="[A-Z][0-9]",
        score=0.8,
        context=("account", "bank", "compte", "cuenta", "iban", "konto"),
        is_valid=_is_iban,
    ),
    Recogniser(
        "secret",
        r"""(?i)(?:api[_-]?key|passwd|password|secret|token)\x20?[:=]\x20?["']?[A-Za-z0-9/+_-]{12,}+["']?""",
        cue="[:=]",
        score=0.7,
        context=("auth", "bearer", "credentials", "login"),
        is_valid=lambda span: span.rlike("[0-9]"),
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cue="-[0-9]",
        score=0.3,
        context=("security", "social", "ssn", "taxpayer"),
        is_valid=lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    Recogniser(
        "local_phone",
        r"(?<![0-9+(.-])(?<![0-9)]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        cue="[0-9]{4}",
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    return F.arrays_overlap(F.split(F.lower(text), r"\P{L}+"), F.lit(list(words))).cast(
        "int"
    )


def _prefix_sums(steps: Column) -> Column:
    """Return the prefix sums of a non-empty array, computed in blocks to stay fast on texts with many matches."""
    block_starts = F.sequence(F.lit(0), F.size(steps) - 1, F.lit(_STRIDE))
    block_sums = F.transform(
        block_starts, lambda start: _total(F.slice(steps, start + 1, _STRIDE))
    )

    def get_prefix_sum(block_sums: Column, index: Column) -> Column:
        block_offset = index % _STRIDE
        preceding_sums = F.slice(block_sums, 1, (index / _STRIDE).cast("int"))
        return _total(preceding_sums) + _total(
            F.slice(steps, index - block_offset + 1, block_offset + 1)
        )

    return _let(
        block_sums,
        lambda block_sums: F.transform(
            steps, lambda _, i: get_prefix_sum(block_sums, i)
        ),
    )


def _find_valid_spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    """Return a recogniser's valid, scored spans, using the gaps between matches to derive positions and context."""

    def build_span(gaps: Column, match: Column, index: Column, end: Column) -> Column:
        before = F.right(gaps[index], F.lit(CHARS_BEFORE))
        after = F.left(gaps[index + 1], F.lit(CHARS_AFTER))
        context = F.concat_ws(" ", before, after)
        score = (
            recogniser.score
            + CONTEXT_BONUS * _contains_any_word(context, recogniser.context)
            - CONTEXT_PENALTY * _contains_any_word(context, NON_PII_CONTEXT_WORDS)
        )
        score = F.round(F.least(score, F.lit(1.0)), 6)
        finding = F.struct(
            end - F.length(match), F.lit(rank), end, F.lit(recogniser.kind), score
        )
        return F.when(recogniser.is_valid(match), finding)

    def build_spans(split_text: Column) -> Column:
        matches, gaps = split_text[0], split_text[1]
        end_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        ends = _let(end_deltas, _prefix_sums)
        return F.array_compact(
            F.transform(ends, lambda end, i: build_span(gaps, matches[i], i, end))
        )

    split_text = F.array(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0),
        F.split(text, recogniser.pattern),
    )
    has_match = text.rlike(recogniser.cue) & text.rlike(recogniser.pattern)
    return F.when(has_match, _let(split_text, build_spans).cast(_SPANS_TYPE)).otherwise(
        F.array().cast(_SPANS_TYPE)
    )


def find_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``findings`` column: an array of structs with ``start``, ``rank``, ``end``, ``kind`` and ``score``.

    Positions are zero-based code point offsets, with an exclusive end. Findings are sorted by start and then by
    ``rank``, the index of their recogniser; findings of different kinds may overlap. Rows are scanned independently and
    without truncation, so ids may be null or duplicated. Null and empty texts have no findings. An existing
    ``findings`` column is replaced, and empty input gives empty output.
    """

    def find_spans(text: Column) -> Column:
        spans = F.concat(
            *(
                _find_valid_spans(text, recogniser, rank)
                for rank, recogniser in enumerate(recognisers)
            )
        )
        return F.sort_array(F.filter(spans, lambda span: span.score >= min_score))

    return docs.withColumn("findings", _let(sanitised_text(), find_spans))


def redact_text() -> Column:
    """Return ``text`` with its ``findings`` replaced by ``<KIND>``. Overlapping findings use the first one's kind."""
    text = sanitised_text()

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc.end + 1, span.start - acc.end)
        fragment = F.when(
            span.start >= acc.end,
            F.concat(gap, F.lit("<"), F.upper(span.kind), F.lit(">")),
        ).otherwise("")
        return F.struct(
            F.concat(acc.text, fragment).alias("text"),
            F.greatest(acc.end, span.end).alias("end"),
        )

    def append_remaining_text(acc: Column) -> Column:
        return F.concat(acc.text, F.substr(text, acc.end + 1))

    initial_value = F.struct(F.lit(""), F.lit(0)).cast("struct<text: string, end: int>")
    return F.when(
        F.col("text").isNotNull(),
        F.aggregate("findings", initial_value, redact_span, append_remaining_text),
    )
