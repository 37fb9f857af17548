"""Generate synthetic labeled sentences for training the PII model when a corpus has no annotations.

All values are randomly generated: none is a real person's data or a working credential. Half of the
sentences contain hard negatives, such as dates, order numbers and checksums.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from barframe.llm.pii_patterns import (
    CUES,
    KEY_PREFIXES,
    PASSWORD_CUES,
    Span,
    iban_remainder,
    passes_luhn,
)

# Character set for each template placeholder. ``w`` expands to a word, and all other characters are literals.
_ALPHABETS = {
    "9": string.digits,
    "Z": string.digits[1:],
    "x": "0123456789abcdef",
    "X": string.ascii_uppercase + string.digits,
    "Q": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
    "?": string.ascii_letters + string.digits + "!#$%&_-",
}

# Formats that are PII in any context, provided the last digit is a valid Luhn check digit.
_CARD_FORMATS = (
    "9" * 16,
    "9" * 16,
    "9" * 15,
    "9999 9999 9999 9999",
    "9999-9999-9999-9999",
    "9999 999999 99999",
)

# Formats that are PII in any context.
_UNAMBIGUOUS_FORMATS = {
    "account": _CARD_FORMATS,
    "host": (
        "xxxx:xxxx:xxx:xxxx:xxxx:xx:xxxx:xxxx",
        "2001:xxx::xxxx:xxxx",
        "fe80::xxx:xxxx:xxxx",
        "xx:xx:xx:xx:xx:xx",
    ),
    "identity": ("999-99-9999",),
    "mailbox": (
        *(
            "w [at] w [dot] com",
            "w.w(at)w(dot)org",
            "w at w dot net",
            "w99 AT w DOT com",
            "w At w Dot org",
        ),
        *("w @ w.de", "w[at]w.fr"),
    ),
    "secret": tuple(
        "{key}" + body for body in ("Q" * 16, "X" * 16, "*" * 20, "*" * 36, "*" * 48)
    ),
    "telephone": (
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "+9 (999) 999-9999",
        "09 99 99 99 99",
        "099 9999 9999",
    ),
}

# Formats that are PII only when preceded by a cue word for their kind.
_AMBIGUOUS_FORMATS = {
    "account": ("9" * 12, "9" * 13, *_CARD_FORMATS),
    "identity": ("999999999", "999 99 9999"),
    "secret": (
        *("x" * length for length in (12, 16, 20, 32, 40, 64)),
        "?" * 8,
        "?" * 12,
        "*" * 24,
        "X" * 32,
        "w9999",
    ),
    "telephone": ("9999999999", "999-9999", "999 999 999"),
}

_NON_PII_FORMATS = (
    *(
        "2024-09-19",
        "19.09.2019",
        "09/19/2021",
        "20230919",
        "19:39:09",
        "2019-09-19 09:39:19",
        "1999-2019",
        "9.99.999",
    ),
    *(
        "99.999999",
        "9 999 999",
        "999999",
        "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx",
        "https://w.org/w/w-w-2019/w99",
    ),
    *(
        "w: ww",
        "w = ww",
        "w=w_w",
        'w="ww"',
        "w: www",
        "w_w_w_v9",
        "w at w.com",
        "w at w.w.org",
        "w9ww9w",
        "wwwww",
    ),
    *("AB99 XXXX XXXX XXXX", "ISBN 978-9-9999-9999-9", "99 99 99", "w: 9999.99"),
    *(
        "9." + "9" * 12,
        "9." + "9" * 15,
        "2019 2029 2009 1999",
        "Z9 Z9 Z9 Z9 Z9",
        "Z9 Z9 Z9 Z9",
        "Z99 Z99 Z99 Z99",
    ),
)

# Percentage of sentences per case. An "explained" value looks like PII, but its context shows that it is not.
_CASE_WEIGHTS = {
    "evident": 26,
    "announced": 18,
    "unannounced": 18,
    "explained": 4,
    "harmless": 26,
    "iban": 3,
    "word": 5,
}

# Pairs of (separator between the cue word and the value, suffix after the value).
_VALUE_DELIMITERS = (
    (" ", ""),
    (": ", ""),
    ("=", ""),
    (" = ", ""),
    (' = "', '"'),
    ('": "', '"'),
    (" is ", ""),
    ("='", "'"),
)


def generate_synthetic_examples(
    count: int, seed: int = 0, prose: Sequence[str] = ()
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic sentences, each with its PII span if it has one.

    Each value is surrounded by consecutive words from ``prose``, or by random syllables if ``prose`` is empty.
    """
    rng = random.Random(seed)
    for _ in range(count):
        kind, value, cues = _sample_value(rng)
        before, after = _generate_filler(rng, prose) + " ", rng.choice(
            " ,.!#\n"
        ) + " " + _generate_filler(rng, prose)
        if cues:
            separator, suffix = rng.choice(_VALUE_DELIMITERS)
            before = before + rng.choice(cues) + separator
            after = suffix + after
        text = before + value + after
        if rng.random() < 0.1 and not value.startswith(KEY_PREFIXES):
            text = text.upper()
        yield text, [Span(kind, len(before), len(before) + len(value))] if kind else []


def _sample_value(rng: random.Random) -> tuple[str | None, str, tuple[str, ...]]:
    """Sample a value and return its kind (None for non-PII), the value, and the cue words that may precede it."""
    case = rng.choices(list(_CASE_WEIGHTS), list(_CASE_WEIGHTS.values()))[0]
    if case == "harmless":
        return (
            None,
            _fill_template(rng.choice(_NON_PII_FORMATS), rng),
            rng.choice([(), (), CUES["harmless"]]),
        )
    if case == "explained":
        return (
            None,
            _fill_template(
                rng.choice(
                    _UNAMBIGUOUS_FORMATS["account"] + _UNAMBIGUOUS_FORMATS["identity"]
                ),
                rng,
            ),
            CUES["harmless"],
        )
    if case == "iban":
        raw_iban = _fill_template(
            rng.choice(
                [
                    "DE00 9999 9999 9999 9999 99",
                    "GB00XXXX" + "9" * 14,
                    "ES00" + "9" * 20,
                ]
            ),
            rng,
        )
        return (
            "account",
            f"{raw_iban[:2]}{98 - iban_remainder(raw_iban):02}{raw_iban[4:]}",
            rng.choice([(), CUES["account"]]),
        )
    if case == "word":
        cue = rng.choice(CUES["secret"])
        return (
            "secret" if cue in PASSWORD_CUES else None,
            _fill_template("w" * rng.randint(1, 3), rng),
            (cue,),
        )
    formats = _UNAMBIGUOUS_FORMATS if case == "evident" else _AMBIGUOUS_FORMATS
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in formats.items()
            for template in templates
        ]
    )
    value = _fill_template(template, rng).format(key=rng.choice(KEY_PREFIXES))
    if template in _CARD_FORMATS and case != "announced":
        value = _with_last_digit(value, is_check_digit=case == "evident")
    if case == "unannounced":
        return None, value, rng.choice([(), CUES["harmless"]])
    return (
        kind,
        value,
        CUES[kind] if case == "announced" else rng.choice([(), CUES[kind]]),
    )


def _word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdghklmnprst") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 3))
    )


def _with_last_digit(number: str, is_check_digit: bool) -> str:
    variants = (number[:-1] + digit for digit in number[-1] + string.digits)
    return next(
        value
        for value in variants
        if passes_luhn(re.sub("[ -]", "", value)) == is_check_digit
    )


def _generate_filler(rng: random.Random, prose: Sequence[str]) -> str:
    start = rng.randrange(len(prose) or 1)
    length = rng.randrange(5)
    return " ".join(
        prose[start : start + length] if prose else (_word(rng) for _ in range(length))
    )


def _fill_template(template: str, rng: random.Random) -> str:
    return "".join(
        _word(rng) if char == "w" else rng.choice(_ALPHABETS.get(char, char))
        for char in template
    )
