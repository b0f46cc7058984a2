"""Generate candidate PII spans and extract their format and context features."""

import ipaddress
import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARS = 32


def _extract_digits(value: str) -> str:
    return "".join(character for character in value if "0" <= character <= "9")


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_ssn(value: str) -> bool:
    digits = _extract_digits(value)
    return (
        "001" <= digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )


_COMMON_TLD_PATTERN = regex.compile(r"\W(?:com|org|net|edu|gov|info|io|uk|de|fr|es)$")
_KEY_PREFIX_PATTERN = regex.compile(r"AKIA|AIza|eyJ|gh[pousr]_|[sp]k[_-]|xox[abpr]-")
_SECRET_ASSIGNMENT_PATTERN = (
    "(?i)(?:password|passwd|pwd|secret|token|key)[\"']? ?[=:] ?[\"']?"
)


class CandidateGenerator(NamedTuple):
    """A rule that generates candidates from the leftmost non-overlapping matches of ``pattern``.

    ``gate`` is a cheaper prefilter regex that a text must match first. ``check`` validates the format of a match. If
    the generator is ``decisive``, a valid match is always treated as PII; otherwise the result is just one feature.
    """

    kind: str
    gate: str
    pattern: str
    check: Callable[[str], object]
    decisive: bool = False


# Lookbehinds and possessive quantifiers keep every search linear on long runs of letters or digits.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        decisive=True,
    ),
    CandidateGenerator(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        decisive=True,
    ),
    CandidateGenerator(
        "card", "([0-9][ .-]?){12}", r"[0-9](?:[ -]?[0-9])++", _is_card, decisive=True
    ),
    CandidateGenerator(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, decisive=True
    ),
    CandidateGenerator(
        "email",
        r"(?i)[\[({]at[\])}]| @ | at [\w-]+(\.\w| dot | ?[\[({]dot)",
        r"(?ai)(?<![\w.+-])[\w.+-]++(?: ?[\[({]at[\])}] ?| at | @ )[\w-]++"
        r"(?:(?: ?[\[({]dot[\])}] ?| dot |\.)\w[\w-]*+)+",
        lambda value: _COMMON_TLD_PATTERN.search(value),
    ),
    CandidateGenerator(
        "ip",
        ":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _is_ipv6,
    ),
    CandidateGenerator(
        "card",
        "([0-9][ .-]?){12}",
        r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5})(?![0-9])",
        _is_card,
    ),
    CandidateGenerator(
        "phone",
        "([0-9][ ()./-]{0,2}){8}",
        r"(?<![0-9])(?:0[1-9](?:[ .][0-9]{2}){4}"
        r"|(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{3,4})(?![0-9])",
        _is_phone,
    ),
    CandidateGenerator(
        "ssn",
        "([0-9][ ()./-]{0,2}){8}",
        r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        _is_ssn,
    ),
    CandidateGenerator(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        lambda value: iban_remainder(value.replace(" ", "")) == 1,
    ),
    CandidateGenerator(
        "secret",
        "[0-9][A-Za-z0-9+/_-]{9}|[A-Za-z0-9+/_-]{9}[0-9]",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}",
        lambda value: _KEY_PREFIX_PATTERN.match(value),
    ),
    CandidateGenerator(
        "secret",
        _SECRET_ASSIGNMENT_PATTERN,
        rf"{_SECRET_ASSIGNMENT_PATTERN}\K[^\s\"',;]{{5,}}[^\s\"',;.!]",
        _extract_digits,
    ),
)

# Keywords that typically precede each kind of PII, followed by those that precede a non-PII number or digest.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "server", "adresse"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "secret",
        "key",
        "password",
        "passwd",
        "pwd",
        "bearer",
        "apikey",
        "credential",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "ticket",
    "part",
    "ref",
    "timestamp",
    "total",
    "version",
    "build",
    "commit",
    "checksum",
    "digest",
    "sha1",
    "sha256",
    "md5",
    "uuid",
)


def _compile_keyword_pattern(keywords: tuple[str, ...]) -> "regex.Pattern":
    """Compile a pattern that searches right to left, so it finds the keyword closest to the span."""
    return regex.compile(rf"(?r)(?<!\p{{L}})(?:{'|'.join(keywords)})(?![\p{{L}}0-9])")


_GENERATOR_PATTERNS = [
    regex.compile(generator.pattern) for generator in CANDIDATE_GENERATORS
]
_KEYWORD_PATTERNS = {
    kind: _compile_keyword_pattern(keywords)
    for kind, keywords in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_PATTERN = _compile_keyword_pattern(NON_PII_KEYWORDS)
_DIGIT_GROUP_PATTERN = regex.compile("[0-9]+")
_OBFUSCATED_SYMBOL_PATTERN = regex.compile(r"(?i)[\[({](?:at|dot)[\])}]| dot | @ ")


class Candidate(NamedTuple):
    """A candidate span with code point offsets (``end`` is exclusive). ``features`` is None if it is ``certain``."""

    kind: str
    start: int
    end: int
    certain: bool
    features: list[float] | None


def _distance_to_keyword(keyword_pattern: "regex.Pattern", before: str) -> int:
    match = keyword_pattern.search(before)
    return len(before) - match.end() if match else _CONTEXT_CHARS


def _extract_features(
    text: str, start: int, end: int, generator_index: int, well_formed: bool
) -> list[float]:
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start].lower()
    after = text[end : end + 2]
    char_counts = Counter(value)
    group_lengths = [len(group) for group in _DIGIT_GROUP_PATTERN.findall(value)] or [0]
    format_features = [
        well_formed,
        len(value),
        sum(group_lengths),
        len(group_lengths),
        max(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        sum(n for character, n in char_counts.items() if character.isalpha())
        / len(value),
        value not in (value.lower(), value.upper()),
        -sum(n * math.log2(n / len(value)) for n in char_counts.values()) / len(value),
        *[char_counts[separator] for separator in " -./("],
        value[0] in "+0",
        len(_OBFUSCATED_SYMBOL_PATTERN.findall(value)),
    ]
    context_features = [
        _distance_to_keyword(
            _KEYWORD_PATTERNS[CANDIDATE_GENERATORS[generator_index].kind], before
        ),
        _distance_to_keyword(_NON_PII_KEYWORD_PATTERN, before),
        before[-1:].isalnum() or after[:1].isalnum(),
        before[-1:] in tuple(".,/-_") and before[-2:-1].isalnum(),
        after[:1] in tuple(".,/-_") and after[1:].isalnum(),
        (before[-1:] == " " and before[-2:-1].isdigit())
        or (after[:1] == " " and after[1:].isdigit()),
        before.rstrip(" \"'").endswith(("=", ":")),
    ]
    return [
        float(feature)
        for feature in (
            *[generator_index == i for i in range(len(CANDIDATE_GENERATORS))],
            *format_features,
            *context_features,
        )
    ]


def generate_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield (row index, text, candidates) for each text that matches a prefilter.

    Candidates from different generators may overlap.
    """
    prefilters = list(
        dict.fromkeys(generator.gate for generator in CANDIDATE_GENERATORS)
    )
    row_indices = np.flatnonzero(
        pc.match_substring_regex(
            texts, "|".join(f"(?:{prefilter})" for prefilter in prefilters)
        )
    )
    texts = texts.take(row_indices)
    prefilter_masks = {
        prefilter: pc.match_substring_regex(texts, prefilter).to_pylist()
        for prefilter in prefilters
    }
    for i, text in enumerate(texts.to_pylist()):
        candidates = []
        for generator_index, (generator, pattern) in enumerate(
            zip(CANDIDATE_GENERATORS, _GENERATOR_PATTERNS)
        ):
            for match in (
                pattern.finditer(text) if prefilter_masks[generator.gate][i] else ()
            ):
                well_formed = bool(generator.check(match[0]))
                certain = well_formed and generator.decisive
                features = (
                    None
                    if certain
                    else _extract_features(
                        text, *match.span(), generator_index, well_formed
                    )
                )
                candidates.append(
                    Candidate(generator.kind, *match.span(), certain, features)
                )
        yield row_indices[i], text, candidates
