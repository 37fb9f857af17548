"""Pattern-based PII detection: rule-based matches, and candidate spans for a model to score.

No pattern matches across a newline, and all patterns run in linear time.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
MODEL_BASED_KINDS = ("account", "host", "identity", "mailbox", "secret", "telephone")
KINDS = RULE_BASED_KINDS + MODEL_BASED_KINDS

# API key and token prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
    "eyJ",
)

# Only lines that match this regex are scanned. The syntax is valid in both Python and Arrow.
PREFILTER_REGEX = "|".join([r"[0-9@=:\[(]", " [Aa][Tt] ", *KEY_PREFIXES])


class Span(NamedTuple):
    """A text span given as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


_LOCAL_PART_PATTERN = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = re.compile(
    rf"{_LOCAL_PART_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
)
_IP_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Variants anchored to the start of a character run. Retrying at every position in a long run would take quadratic time.
_RUN_START_PATTERNS = {
    _EMAIL_PATTERN: re.compile(f"(?<!{_LOCAL_PART_PATTERN}){_EMAIL_PATTERN.pattern}"),
    _IP_PATTERN: re.compile(f"(?<![0-9]){_IP_PATTERN.pattern}"),
}

_OBFUSCATED_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | @ )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

# (kind, pattern) pairs for candidate generation. The first capture group is the candidate span.
_CANDIDATE_PATTERNS = [
    ("account", re.compile(r"(?<![0-9])([0-9]{12,19})(?![0-9])")),
    (
        "account",
        re.compile(
            r"(?<![0-9-])([0-9]{4}([ -])[0-9]{4,6}\2[0-9]{4,5}(?:\2[0-9]{4})?)(?![0-9])"
        ),
    ),
    (
        "account",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b"),
    ),
    (
        "host",
        re.compile(
            r"(?<![\w:])([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?![\w:])"
        ),
    ),
    ("identity", re.compile(r"(?<![0-9])([0-9]{3}([ -]?)[0-9]{2}\2[0-9]{4})(?![0-9])")),
    (
        "mailbox",
        re.compile(
            rf"(?<![\w.])([\w.]++{_OBFUSCATED_AT_PATTERN}[\w-]++(?:{_OBFUSCATED_DOT_PATTERN}\w++){{1,3}})",
            re.IGNORECASE,
        ),
    ),
    ("secret", re.compile(r"""[=:] ?["']?([^\s"',;=:]{6,}+)""")),
    (
        "secret",
        re.compile(
            r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9]|[A-Z]{20})([A-Za-z0-9_+/-]{16,}+={0,2})"
        ),
    ),
    (
        "telephone",
        re.compile(
            r"(?<![0-9])((?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)"
            r"[0-9]{2,4}([ .-]?)[0-9]{2,4}(?:\2[0-9]{2,4}){0,2})(?![0-9])"
        ),
    ),
]

# Cue words that mark the following value as a secret, even if it is an ordinary word.
PASSWORD_CUES = ("password", "passwd", "pwd", "passwort")

# Cue words before a span that indicate a PII kind or, for "harmless", a non-PII value.
CUES = {
    "account": (
        "account",
        "card",
        "iban",
        "visa",
        "pay",
        "payment",
        "konto",
        "compte",
        "cuenta",
        "tarjeta",
        "carte",
    ),
    "host": ("ip", "ipv6", "mac", "host", "client", "device"),
    "identity": ("ssn", "social", "taxpayer", "passport", "national"),
    "mailbox": ("mail", "email", "write", "contact", "courriel", "correo"),
    "secret": (*PASSWORD_CUES, "secret", "token", "key", "apikey", "bearer", "auth"),
    "telephone": (
        "phone",
        "tel",
        "call",
        "fax",
        "mobile",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "harmless": (
        *(
            "order",
            "invoice",
            "tracking",
            "isbn",
            "sku",
            "serial",
            "ticket",
            "ref",
            "timestamp",
            "total",
            "version",
        ),
        *(
            "commit",
            "sha",
            "sha1",
            "sha256",
            "md5",
            "checksum",
            "hash",
            "build",
            "uuid",
            "etag",
        ),
    ),
}
_CONTEXT_CHARS = 40
_DATE_PATTERN = re.compile(
    r"(?:19|20)[0-9]{2}[./-]?[01][0-9][./-]?[0-3][0-9]\b|[0-3][0-9][./-][0-3][0-9][./-](?:19|20)[0-9]{2}"
)
_PREFILTER_PATTERN = re.compile(PREFILTER_REGEX)


def find_rule_based_spans(text: str) -> list[Span]:
    """Find well-formed email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches for each kind are leftmost and non-overlapping; a match that fails validation is discarded
    entirely. Spans are ordered by ``RULE_BASED_KINDS`` and then by start offset.
    """
    rules = (
        (_EMAIL_PATTERN, bool),
        (
            _IP_PATTERN,
            lambda value: all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            ),
        ),
        (
            _CARD_PATTERN,
            lambda value: 13 <= len(digits := _extract_digits(value)) <= 19
            and passes_luhn(digits),
        ),
        (_PHONE_PATTERN, lambda value: 9 <= len(_extract_digits(value)) <= 15),
    )
    line_ranges = list(_find_candidate_lines(text))
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in zip(RULE_BASED_KINDS, rules)
        for line_range in line_ranges
        for match in _leftmost_matches(pattern, text, *line_range)
        if is_valid(match[0])
    ]


def candidates(text: str) -> Iterator[tuple[Span, list[float]]]:
    """Yield each span matched by a candidate pattern, with its feature vector. Candidates may overlap."""
    for line_range in _find_candidate_lines(text):
        for pattern_idx, (kind, pattern) in enumerate(_CANDIDATE_PATTERNS):
            for match in pattern.finditer(text, *line_range):
                span = Span(kind, *match.span(1))
                pattern_one_hot = [
                    pattern_idx == idx for idx in range(len(_CANDIDATE_PATTERNS))
                ]
                yield span, [
                    *pattern_one_hot,
                    *_format_features(match[1]),
                    *_context_features(text, span, line_range[0]),
                ]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) << idx % 2, 10))
            for idx, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    chars = re.findall("[A-Z0-9]", value)
    return int("".join(str(int(char, 36)) for char in chars[4:] + chars[:4]) or 0) % 97


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        end = text.find("\n", match.start())
        end = len(text) if end < 0 else end
        yield text.rfind("\n", 0, match.start()) + 1, end


def _leftmost_matches(
    pattern: re.Pattern, text: str, start: int, end: int
) -> Iterator[re.Match]:
    search_pattern = _RUN_START_PATTERNS.get(pattern, pattern)
    while match := pattern.match(text, start, end) or search_pattern.search(
        text, start, end
    ):
        yield match
        start = match.end()


def _format_features(value: str) -> list[float]:
    digits = _extract_digits(value)
    length = len(value)
    group_lengths = list(map(len, re.findall(r"[^\W_]+", value))) or [0]
    is_short = length <= 42
    return [
        length,
        len(digits),
        len(digits) / length,
        sum(map(str.isupper, value)) / length,
        len(re.findall("[0-9a-fA-F]", value)) / length,
        len(re.findall(r"[a-z]+|[A-Z]+|[0-9]+|.", value)) / length,
        -sum(count * math.log2(count / length) for count in Counter(value).values())
        / length,
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        *(value.count(char) for char in " -./:(+["),
        is_short and len(digits) >= 12 and passes_luhn(digits),
        is_short and iban_remainder(value) == 1,
        value.startswith(KEY_PREFIXES),
        value.startswith("0"),
        "dot" in value.lower(),
        bool(_DATE_PATTERN.match(value)),
        value.isalpha() and (value[1:].islower() or value.isupper()),
    ]


def _context_features(text: str, span: Span, line_start: int) -> list[float]:
    before = text[max(line_start, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + 2]
    words = set(re.findall(r"[^\W_]+", before.lower())[-3:])
    return [
        not words.isdisjoint(CUES[span.kind]),
        not words.isdisjoint(CUES["harmless"]),
        not words.isdisjoint(PASSWORD_CUES),
        before[-1:].isalnum() or after[:1].isalnum(),
        bool(re.search(r"\w[./,-]\Z", before) or re.match(r"[./,-]\w", after)),
        before.endswith(('"', "'")),
        before.rstrip("\"' ").endswith("="),
        before.rstrip("\"' ").endswith(":"),
    ]
