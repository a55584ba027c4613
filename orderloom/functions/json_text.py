"""Validation and normalisation of JSON strings, with no limit on nesting depth or token length."""

import json
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
# Invalid input yields an empty token and consumes the rest of the text.
_TOKEN = rf"[ \t\n\r]*+(?:({_STRING}|{_SCALAR}|[\[\]{{}},:])[ \t\n\r]*+|[\s\S]++)"

# RFC 8259 grammar as a transition table: expected symbol + token -> symbols to push, with the top of the stack last.
# Symbols: V = value, A = array start, O = object start, E = more elements, M = more members, K = key, C = colon.
_VALUE_START_STATES = {'"': "", "0": "", "[": "A", "{": "O"}
_GRAMMAR = {
    **{f"V{token}": state for token, state in _VALUE_START_STATES.items()},
    **{f"A{token}": f"E{state}" for token, state in _VALUE_START_STATES.items()},
    **{"A]": "", "E,": "EV", "E]": ""},
    **{'O"': "MVC", "O}": "", "M,": "MK", "M}": "", 'K"': "VC", "C:": ""},
}

# Values that do not round-trip through a variant: exponents, very long numbers and escaped surrogates.
_LOSSY_AS_VARIANT = r"\d[eE][+-]?\d++\s*+(?:[,\]}]|\z)|[\d.]{38}|\\u[dD][89a-fA-F]"
_MAX_PLAIN_ZEROS = 38
_NORMALISED_TYPE = pa.struct({"text": pa.string(), "key_count": pa.int32()})


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one RFC 8259 JSON value; return false for null.

    Spark's parsers ignore trailing content after the first value. Only a single value is valid both as an object
    member and as the contents of an array, so ``text`` is parsed in both positions. The parsers also fail on
    deep nesting and on long keys and numbers, so rejected input falls back to a direct grammar check.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"value":{prefix}'), text, F.lit(f'{suffix},"reached_end":true}}')
        )
        return F.from_json(wrapped, "reached_end boolean", _STRICT_JSON_OPTIONS)[
            "reached_end"
        ].isNotNull()

    return F.when(
        parses_when_wrapped("", "") & parses_when_wrapped("[", "]"), True
    ).otherwise(_matches_json_grammar(text))


def _matches_json_grammar(text: Column) -> Column:
    """Validate ``text`` with a pushdown automaton whose stack, a string, becomes null at the first unexpected token."""
    grammar = F.from_json(F.lit(json.dumps(_GRAMMAR)), "map<string, string>")

    def consume_token(stack: Column, token: Column) -> Column:
        token_type = F.translate(F.left(token, F.lit(1)), "-123456789tfn", "0" * 13)
        return F.concat(
            F.left(stack, F.octet_length(stack) - 1),
            grammar[F.concat(stack.substr(-1, 1), token_type)],
        )

    return F.aggregate(
        F.regexp_extract_all(text, F.lit(rf"\G{_TOKEN}")), F.lit("V"), consume_token
    ).eqNullSafe("")


def normalise_json(document: Column) -> Column:
    """Return a struct with the canonical ``text`` of a valid JSON ``document`` and, for objects, its ``key_count``.

    The canonical form sorts keys, keeps the last duplicate key, and drops whitespace, redundant escapes and trailing
    zeros. Spark's variant type handles nearly all documents. Those it would reject or alter fall back to a Python UDF
    that produces the same format.
    """
    native_json = F.when(
        ~document.rlike(_LOSSY_AS_VARIANT), F.to_json(F.try_parse_json(document))
    )
    fallback_udf = F.arrow_udf(_normalise_batch, "text string, key_count int")
    native_result = F.struct(
        native_json.alias("text"),
        F.array_size(F.json_object_keys(native_json)).alias("key_count"),
    )
    return F.coalesce(
        fallback_udf(F.when(native_json.isNull(), document)), native_result
    )


def _normalise_batch(documents: pa.Array) -> pa.Array:
    return pa.array(
        [document and _normalise(document) for document in documents.to_pylist()],
        _NORMALISED_TYPE,
    )


def _normalise(document: str) -> tuple[str, int | None]:
    """Return the canonical text and key count, using a stack of open arrays and objects to avoid recursion."""
    stack, key_count = [[]], None
    for token in re.findall(_TOKEN, document):
        if token in "[{":
            stack.append([])
        elif token == "]":
            elements, key_count = stack.pop(), None
            stack[-1].append(f"[{','.join(elements)}]")
        elif token == "}":
            parts = stack.pop()
            members = dict(zip(parts[::2], parts[1::2]))
            keys = sorted(
                members,
                key=lambda key: json.loads(key).encode("utf-16-be", "surrogatepass"),
            )
            stack[-1].append(
                "{" + ",".join(f"{key}:{members[key]}" for key in keys) + "}"
            )
            key_count = len(keys)
        elif token not in ",:":
            stack[-1].append(
                _normalise_string(token)
                if token[0] == '"'
                else token if token.isalpha() else _normalise_number(token)
            )
    return stack[0][0], key_count


def _normalise_string(token: str) -> str:
    def escape_char(match: re.Match) -> str:
        escaped = json.dumps(match[0])[1:-1]
        return escaped if len(escaped) == 2 else f"\\u{ord(match[0]):04X}"

    return (
        '"'
        + re.sub(r'["\\\x00-\x1f\ud800-\udfff]', escape_char, json.loads(token))
        + '"'
    )


def _normalise_number(token: str) -> str:
    """Format a number in plain notation, or scientific notation if it needs more zeros than a variant supports."""
    mantissa, _, exponent = token.lower().lstrip("-").partition("e")
    integer_part, _, fraction = mantissa.partition(".")
    trimmed = (integer_part + fraction).rstrip("0")
    if not trimmed:
        return "0"
    digits = trimmed.lstrip("0")
    power = int(Decimal(exponent or 0)) + len(integer_part) - len(trimmed)
    scientific = f"{'-' * token.startswith('-')}{digits}e{Decimal(power):f}"
    return (
        f"{Decimal(scientific):f}"
        if -_MAX_PLAIN_ZEROS - len(digits) <= power <= _MAX_PLAIN_ZEROS
        else scientific
    )
