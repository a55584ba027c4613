"""Spark expressions that generate candidate PII spans and extract their classification features.

The patterns use possessive quantifiers and match only from the start of a character run. They therefore take linear
time and do not grow the stack, even on a megabyte of digits.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.expressions import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARACTERS = 32

# Context keywords that indicate each PII kind or a non-PII number, in the languages of the corpus.
CUES = {
    "email": "e-?mail|contact|write to|reach|courriel|correo",
    "ip": "ip|ipv6|host|server|address|login",
    "card": "card|visa|mastercard|amex|payment|carte|karte|kreditkarte|tarjeta",
    "phone": "call|phone|tel|fax|mobile|cell|whatsapp|telefon|téléphone|teléfono|appelez|llame",
    "national_id": "ssn|social security|tax id|passport|national id",
    "iban": "iban|account|transfer|bank|konto|compte|cuenta",
    "secret": "password|passwd|pwd|token|secret|key|bearer|passwort|contraseña",
}
NON_PII_CUES = "order|invoice|tracking|isbn|version|build|commit|sha|checksum|model|serial|ref|total|price|date|page"
UNITS = "%|€|usd|eur|dollars|km|kg|bytes|people|units"


def passes_luhn(value: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.reverse(
        F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")
    )
    weighted = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return (
        F.aggregate(weighted, F.lit(0), lambda total, digit: (total + digit) % 10) == 0
    )


def _count_matches(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    return _count_matches(value, "[0-9]").between(12, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return _count_matches(value, "[0-9]").between(9, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for candidate spans. In a *base* generator, ``check`` accepts or rejects matches instead of the model."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None


_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\p{{L}}\d._%+-])[\p{{L}}\d._%+-]++{_AT}[\p{{L}}\d-]++(?:{_DOT}[\p{{L}}\d-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card", r"\d(?<!\w\d)\d{3}[ .-]?\d{4}[ .-]?\d{4}[ .-]?\d{3,4}+(?!\w)"
    ),
    CandidateGenerator("phone", r"[+(\d](?<![\w+(].)\d?+[\d ()./-]{4,18}\d(?!\w)"),
    CandidateGenerator(
        "national_id", r"\d(?<![\w-]\d)\d{2}[ -]?\d{2}[ -]?\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban", r"[A-Z](?<!\w.)[A-Z]\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{8,}+"
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text. Spans from different generators may overlap.

    Each has ``kind`` (an index into ``KINDS``), ``base``, ``start`` and ``end`` (code points, end exclusive), its
    ``value``, and the context ``before`` and ``after`` it, truncated at the same generator's adjacent matches.
    """
    email_spans = [
        _extract_candidate_spans(text, generator)
        for generator in CANDIDATE_GENERATORS
        if generator.kind == "email"
    ]
    other_spans = [
        _extract_candidate_spans(text, generator)
        for generator in CANDIDATE_GENERATORS
        if generator.kind != "email"
    ]
    # All non-email kinds contain a digit, so a cheap pre-check skips their patterns for most prose.
    return F.flatten(
        F.array_compact(
            F.array(*email_spans, F.when(text.rlike("[0-9]"), F.concat(*other_spans)))
        )
    )


def _extract_candidate_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Extract one generator's spans. Gaps and matches alternate, so their cumulative lengths give the offsets."""

    def build_spans(gaps: Column, matches: Column) -> Column:
        ends = prefix_scan(
            F.transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value)),
            operator.add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                F.lit(KINDS.index(generator.kind)).alias("kind"),
                F.lit(generator.check is not None).alias("base"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, generator.pattern)),
            lambda gaps: build_spans(gaps, matches),
        )

    candidates = let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches
    )
    return (
        F.filter(candidates, lambda span: generator.check(span["value"]))
        if generator.check
        else candidates
    )


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})")

    format_features = [
        *(candidate["kind"] == kind_index for kind_index in range(len(KINDS))),
        F.length(value),
        *(
            _count_matches(value, pattern)
            for pattern in ("[0-9]", "[A-Z]", "[g-z]", " ", "-", r"\.", ":", "[0-9]+")
        ),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        value.rlike("^[+(0]"),
        value.rlike(r"(?i)@|[\[(]at|\bdot\b"),
        value.rlike(r"^(?:19|20)\d\d\D|\D(?:19|20)\d\d$"),
        value.rlike("^(?:AKIA|ghp_|sk[-_]|xox)"),
        _is_card(value),
    ]
    context_features = [
        F.array(*(is_preceded_by(CUES[kind]) for kind in KINDS))[candidate["kind"]],
        is_preceded_by(NON_PII_CUES),
        before.rlike("[=:] ?[\"']?$"),
        before.rlike(r"(?:[$€£#/]|\d[.,-])$"),
        after.rlike(rf"(?i)^ ?(?:{UNITS})(?![\p{{L}}%])"),
        after.rlike(r"^[.,/-]\w"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )
