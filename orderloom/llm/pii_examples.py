"""Synthetic annotated sentences for training the PII model when no labelled text is available.

Values are generated at random from format strings, where ``9`` is a digit, ``X`` an uppercase letter or digit, ``h`` a
hexadecimal digit and ``W`` a random word.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.expressions import create_literal_df

# Each entry is (PII kind, context phrases, value formats). A kind of None marks hard negatives that resemble PII.
EXAMPLE_TEMPLATES = (
    (
        "email",
        ["{}", "email {}", "contact: {}", "write to {}"],
        ["W@W.com", "W.W@W.org", "W99@W.W.net", "éW@W.fr"],
    ),
    (
        "email",
        ["{}", "email {}", "reach me: {}"],
        ["W [at] W [dot] com", "W(at)W.de", "W at W dot org", "W @ W.com"],
    ),
    ("email", ["email {}", "e-mail: {}"], ["W at W.com"]),
    (
        None,
        ["{}", "it is {}", "{}/docs"],
        ["available at W.org", "look at W.W.com", "W at W.W", "W at 99.99"],
    ),
    (
        "ip",
        ["{}", "host {}", "login from {}"],
        ["2001:db8:hhhh::hhh", "hhhh:hhh:hh:hhhh:h:hhhh:hh:hhhh", "fe80::hh:h"],
    ),
    (
        None,
        ["{}", "at {}", "duration {}"],
        ["99:99:99", "9:99:99", "99:99:99:99", "9:9:9", "h::h"],
    ),
    (
        "card",
        ["{}", "card {}", "visa: {}", "tarjeta {}"],
        ["9999 9999 9999 9999", "9999-9999-9999-9999", "9" * 16],
    ),
    (
        "card",
        ["card number {}", "amex {}", "Kreditkarte {}"],
        ["9999.9999.9999.9999", "37" + "9" * 13],
    ),
    (
        None,
        ["order {}", "tracking no. {}", "serial {}", "/{}.html", "0.{}", "{} bytes"],
        ["9" * 16, "9" * 15],
    ),
    (
        "phone",
        ["{}", "call {}", "tel. {}"],
        ["(999) 999-9999", "999-999-9999", "999.999.9999", "09 99 99 99 99"],
    ),
    (
        "phone",
        ["{}", "Telefon {}", "fax: {}"],
        ["+99 999 9999999", "+9 (999) 999-9999", "0999/999999", "099 999 9999"],
    ),
    (
        "phone",
        ["call me on {}", "phone: {}", "mobile {}", "teléfono {}"],
        ["9" * 10, "999-9999", "999 999 999"],
    ),
    (
        None,
        ["{}", "date {}", "on {}"],
        ["2099-09-19", "19.09.2099", "09/19/1999", "1999-2099", "2099-09-19 19"],
    ),
    (
        None,
        ["{}", "total {}", "${}", "{} people", "{} EUR"],
        ["9 999 999", "99.999.999", "99999.99", "999 999 999"],
    ),
    (
        None,
        ["{}", "invoice {}", "ref #{}", "order no. {}"],
        ["9" * 7, "9" * 8, "9" * 9, "9" * 10, "9" * 13],
    ),
    (
        None,
        ["{}", "ISBN {}", "page {}"],
        ["978-9-99-999999-9", "999-999", "9 9 9 9 9", "99 99 99", "9999 - 9999"],
    ),
    (
        None,
        ["{}", "scores: {}"],
        [
            " ".join("9" * 8),
            " ".join("9" * 25),
            " ".join(["99"] * 14),
            "9.9 9.9 99.9 9.99",
        ],
    ),
    (
        None,
        ["{}", "version {}", "build {}"],
        ["9.99.9999", "99.9.9999.999", "399.999.99.999", "9.9.9-99"],
    ),
    ("national_id", ["{}", "SSN {}", "tax id: {}"], ["999-99-9999"]),
    (
        "national_id",
        ["SSN: {}", "social security number {}", "passport {}"],
        ["9" * 9, "999 99 9999"],
    ),
    (None, ["model {}", "serial {}", "order {}"], ["999-99-9999", "999-999-9999"]),
    (
        "iban",
        ["{}", "IBAN {}", "account: {}"],
        ["DE99 9999 9999 9999 9999 99", "GB99BANK" + "9" * 14, "ES" + "9" * 22],
    ),
    (None, ["{}", "model {}", "tracking {}"], ["AB99XXXX9999", "ZT99 XXXX XXXX"]),
    (
        "secret",
        ["password={}", 'token = "{}"', "api_key: {}", "Bearer {}"],
        ["h" * 18, "h" * 40, "W99W", "X" * 24],
    ),
    (
        "secret",
        ["{}", "key {}"],
        ["AKIA" + "X" * 16, "sk-" + "Xh" * 16, "sk_live_" + "hX" * 12],
    ),
    (
        None,
        ["{}", "commit {}", "checksum: {}", "/{}.png"],
        ["h" * 8, "h" * 32, "h" * 40, "W9999", "W-99-W", "X" * 10],
    ),
)

_ALPHABETS = {
    "9": string.digits,
    "X": string.ascii_uppercase + string.digits,
    "h": string.digits + "abcdef",
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``), deterministic per ``seed``."""
    rng = random.Random(seed)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))

    def fill_placeholder(symbol: str) -> str:
        return (
            random_word()
            if symbol == "W"
            else rng.choice(_ALPHABETS.get(symbol, symbol))
        )

    rows = []
    for kind, phrases, formats in rng.choices(EXAMPLE_TEMPLATES, k=count):
        prefix, _, suffix = rng.choice(phrases).partition("{}")
        prefix = " ".join([*(random_word() for _ in range(rng.randint(0, 3))), prefix])
        suffix = " ".join(
            [
                suffix + rng.choice(["", "", ".", ",", "!"]),
                *(random_word() for _ in range(rng.randint(0, 2))),
            ]
        )
        value = "".join(map(fill_placeholder, rng.choice(formats)))
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        rows.append({"text": prefix + value + suffix, "spans": spans})
    return create_literal_df(
        spark,
        rows,
        "text: string, spans: array<struct<kind: string, start: int, end: int>>",
    )
