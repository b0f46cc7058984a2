"""Synthetic annotated training data for the span model, for users without labeled data of their own.

Training sets should not contain real PII, so every value is randomly generated. Each text mixes filler words with a
few PII values or hard negatives (such as order numbers, digests and dates), with or without a context keyword.
"""

import string
import uuid
from collections.abc import Callable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from slatewise.llm.span_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_remainder,
    luhn_remainder,
)
from slatewise.sources.folders import materialize

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_PHONE_TEMPLATES = (
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "0%# #### ####",
    "0%## %##-####",
    "0%#/#######",
    "0% ## ## ## ##",
    "+1 (%##) %##-####",
    "+1 (###) ###-####",
    "+%# %## ### ####",
    "+%# %# #### ####",
)
_CARD_TEMPLATES = (
    "#" * 16,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "3### ###### #####",
)
_KEY_TEMPLATES = ("&" * 32, "&" * 40, "&" * 64, "*" * 23 + "#", "#" + "*" * 42 + "=")
_PREFIXED_KEY_TEMPLATES = ("sk-#" + "*" * 31, "ghp_#" + "*" * 35, "AKIA" + "^#^^" * 4)
_PASSWORD_TEMPLATES = (
    "*" * 7 + "#",
    "*****#!*#*",
    "#" + "*" * 13,
    "&" * 11 + "#",
    "#" + "&" * 17,
)
_NUMBER_TEMPLATES = (
    "##",
    "####",
    "######",
    "19##-20##",
    "20##-0%-1#",
    "1#/0%/20##",
    "%## ### ###",
    "% ### ### ### ###",
    "#.#.#",
    "0." + "#" * 9,
    "%." + "#" * 15,
    "1#:3#:2#",
    "%.#.#.%###",
    "1" + "#" * 9,
    "%" + "#" * 8,
    "%" + "#" * 7,
    "## ## ## ## ## ## ##",
    "19## 19## 20## 20## 20##",
    "1#" + "#" * 11,
    "#" * 24,
    "^^## ^^^^ ^^^^",
    "&&:&&:&&:&&",
)
_LABELLED_NUMBER_TEMPLATES = (
    "#" * 12,
    "#" * 14,
    "#" * 16,
    "#" * 18,
    "###-#######-#######",
    "978-#-##-######-#",
    "###-###-####",
    "###-##-####",
    "^^############",
    "&" * 32,
    "&" * 40,
    "&" * 64,
)
_KEYWORD_TEMPLATES = ("{} ", "{}: ", "{} is ", "{} no. ", "{}=", '{} = "', '"{}": "')


def _fill_template(random: Random, *templates: str) -> str:
    """Pick a template and replace each placeholder with a random character from ``_PLACEHOLDER_ALPHABETS``."""
    return "".join(
        random.choice(_PLACEHOLDER_ALPHABETS.get(symbol, symbol))
        for symbol in random.choice(templates)
    )


def _random_word(random: Random) -> str:
    return "".join(
        random.choices("eeettaaooiinnsshrdlcumwfgyp", k=random.randint(2, 12))
    )


def _random_obfuscated_email(random: Random) -> str:
    at, dot = random.choice(
        [
            (" [at] ", " [dot] "),
            ("(at)", "."),
            ("[at]", "[dot]"),
            (" at ", " dot "),
            (" @ ", "."),
        ]
    )
    return f"{_random_word(random)}{at}{_random_word(random)}{dot}{random.choice(['com', 'org', 'net', 'de', 'pl'])}"


def _random_card_number(random: Random, mistyped: bool = True) -> str:
    """Generate a card number. The Luhn check digit may be wrong if ``mistyped`` is set or there are no separators.

    A mistyped number is nearly as sensitive as a valid one. With separators, though, it needs a context keyword to
    distinguish it from a row of numbers.
    """
    payload = _fill_template(random, *_CARD_TEMPLATES)[:-1]
    check_digit = -luhn_remainder("".join(filter(str.isdigit, payload)) + "0") % 10
    return f"{payload}{random.choice([check_digit, random.randrange(10)]) if mistyped or payload.isdigit() else check_digit}"


def _random_numeric_row(random: Random) -> str:
    """Generate a table-like row of years, scores or measurements."""
    template, separator = random.choice(
        ["19##", "20##", "1###", "%###", "####", "%##"]
    ), random.choice("    -.")
    return separator.join(
        _fill_template(random, template)
        for _ in range(random.choice([3, 4, 4, 4, 5, 6, 8]))
    )


def _random_iban(random: Random) -> str:
    country, template = random.choice(
        [
            ("DE", "#" * 18),
            ("GB", "^^^^" + "#" * 14),
            ("ES", "#" * 20),
            ("FR", "#" * 23),
        ]
    )
    account = _fill_template(random, template)
    iban = f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
    return random.choice(["", " "]).join(
        iban[start : start + 4] for start in range(0, len(iban), 4)
    )


def _randomize_case(random: Random, text: str) -> str:
    return random.choice([text, text, text.capitalize(), text.upper()])


def _random_non_secret_assignment(random: Random) -> str:
    """Generate a secret keyword followed by a harmless word, variable or call, as found in prose and source code."""
    value = random.choice(["{}", "{}()", "self.{}", "${{{}}}"]).format(
        _random_word(random)
    )
    return (
        random.choice(_KEYWORD_TEMPLATES).format(
            random.choice(CONTEXT_KEYWORDS["secret"])
        )
        + value
    )


# Each entry is (PII kind or None for a hard negative, value generator, probability of a preceding keyword).
_VALUE_GENERATORS: tuple[tuple[str | None, Callable[[Random], str], float], ...] = (
    ("email", _random_obfuscated_email, 0.4),
    (
        "email",
        lambda random: f"{_random_word(random)}.{_fill_template(random, '##')}@{_random_word(random)}.example",
        0.4,
    ),
    ("ip", lambda random: ".".join(str(random.randrange(256)) for _ in range(4)), 0.4),
    (
        "ip",
        lambda random: _fill_template(
            random, "2&&&" + ":&&&&" * 7, "2&&&:&&&:&&::&&&&:&&&", "fe80::&&&&:&&&:&&&&"
        ),
        0.4,
    ),
    ("card", _random_card_number, 1.0),
    *[("card", lambda random: _random_card_number(random, mistyped=False), 0.0)] * 2,
    ("phone", lambda random: _fill_template(random, *_PHONE_TEMPLATES), 0.4),
    ("phone", lambda random: _fill_template(random, *_PHONE_TEMPLATES), 0.0),
    (
        "phone",
        lambda random: _fill_template(
            random, "%" + "#" * 9, "0%#########", "%## ### ###"
        ),
        1.0,
    ),
    (
        "ssn",
        lambda random: _fill_template(
            random, "1##-%#-%###", "4##-#%-###%", "5##-%#-#%##"
        ),
        0.5,
    ),
    ("ssn", lambda random: _fill_template(random, "2##%#%###", "3## %# %###"), 1.0),
    ("iban", _random_iban, 0.4),
    (
        "secret",
        lambda random: random.choice([str, str, str.upper])(
            _fill_template(random, *_KEY_TEMPLATES)
        ),
        1.0,
    ),
    ("secret", lambda random: _fill_template(random, *_PREFIXED_KEY_TEMPLATES), 0.4),
    ("secret", lambda random: _fill_template(random, *_PASSWORD_TEMPLATES), 1.0),
    (None, _random_non_secret_assignment, 0.0),
    *[(None, lambda random: _fill_template(random, *_NUMBER_TEMPLATES), 0.1)] * 4,
    *[(None, _random_numeric_row, 0.1)] * 3,
    (
        None,
        lambda random: _fill_template(
            random, *["%" + "#" * n_digits for n_digits in (11, 12, 13, 16, 17, 18)]
        ),
        0.0,
    ),
    *[(None, lambda random: _fill_template(random, *_LABELLED_NUMBER_TEMPLATES), 1.0)]
    * 3,
    (
        None,
        lambda random: random.choice(
            [
                _fill_template(random, *_KEY_TEMPLATES[:3]),
                str(uuid.UUID(int=random.getrandbits(128))),
            ]
        ),
        0.0,
    ),
    (
        None,
        lambda random: random.choice("-_/").join(
            [*[_random_word(random) for _ in range(4)], _fill_template(random, "20##")]
        ),
        0.0,
    ),
    (
        None,
        lambda random: f"{_random_word(random)} at {_random_word(random)}.{random.choice(['com', 'de', _random_word(random)])}",
        0.0,
    ),
    (
        None,
        lambda random: _randomize_case(
            random,
            f"{_random_word(random)} at {_random_word(random)}.{_random_word(random).title()}",
        ),
        0.0,
    ),
)


def generate_annotated_example(random: Random) -> dict:
    """Generate one text with its ground-truth spans."""
    text, spans = "", []
    for kind, generate_value, keyword_probability in random.choices(
        _VALUE_GENERATORS, k=3
    ):
        text += "".join(
            _random_word(random) + random.choice([" ", " ", " ", ", ", ".\n"])
            for _ in range(random.randrange(7))
        )
        if random.random() < keyword_probability:
            keyword = random.choice(
                CONTEXT_KEYWORDS[kind] if kind else NON_PII_KEYWORDS
            )
            text += random.choice(_KEYWORD_TEMPLATES).format(
                _randomize_case(random, keyword)
            )
        value = generate_value(random)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += (
            value
            + ('"' if text.endswith('"') else "")
            + random.choice([" ", " ", " ", ". ", ", ", "\n", "! "])
        )
    return {"text": text, "spans": spans}


def generate_annotated_examples(
    spark: SparkSession, n_texts: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``n_texts`` rows of (text, spans). The output is deterministic for a given seed."""
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )
    arrow_schema = pa.schema([("text", pa.string()), ("spans", pa.list_(span_type))])

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                generate_annotated_example(Random(f"{seed}/{example_id}"))
                for example_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(examples, arrow_schema)

    spans_ddl = "array<struct<kind: string, start: bigint, end: bigint>>"
    # Materialize the rows, or each downstream task would start a second Python worker that then stays in memory.
    return materialize(
        spark.range(n_texts).mapInArrow(
            generate_batches, f"text string, spans {spans_ddl}"
        )
    )
