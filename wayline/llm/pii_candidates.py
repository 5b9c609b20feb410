"""Rule-based PII detection, candidate span generation and feature extraction for a line of text."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "iban", "national_id", "secret")


class Span(NamedTuple):
    """A range of code point offsets from `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    kind: str

    def shifted(self, offset: int) -> Span:
        return Span(self.start + offset, self.end + offset, self.kind)


_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Access key prefixes used by well-known services.
SECRET_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)

# All rules, and all candidate patterns except the last two, require one of these characters to match.
_PII_TRIGGER_CHARS = re.compile(r"[0-9@=:(\[{]")

_OBFUSCATED_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| @ )"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?| dot )"
# High-recall patterns, each for one PII kind. Matches may overlap, and group 1 captures the span.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        (
            "email",
            rf"(?<![\w.%+-])([\w.%+-]{{1,64}}+{_OBFUSCATED_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}})",
        ),
        ("ip", r"(?<![\w.])(\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3})(?!\w)"),
        ("ip", r"(?<![\w:])([0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7})(?![\w:])"),
        ("card", r"(?<!\w)(\d{12,19})(?!\w)"),
        (
            "card",
            r"(?<![\w-])(?=(\d{4}([ .-])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5}))(?!\w))",
        ),
        (
            "phone",
            r"(?<![\w+])((?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)",
        ),
        ("phone", r"(?<![\w+])([+(]?\d(?:[ ()./-]{0,2}\d){6,14})(?!\w)"),
        ("iban", r"(?<!\w)([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?)(?!\w)"),
        ("national_id", r"(?<![\w-])(\d{3}([ -]?)\d{2}\2\d{4})(?![\w-])"),
        ("secret", r"""[=:] ?["']?([^\s"',;]{5,}[^\s"',;.])"""),
        ("secret", r"://[^\s/:@]*+:([^\s/@]++)@"),
        ("secret", r"(?<= )([A-Za-z]++\d\w++)"),
        ("secret", r"(?<![\w+/-])([\w+/-]{16,}+(?:\.[\w+/-]{8,}+)*+={0,2})"),
        ("email", r"(?<!\w)(\w++(?: dot \w++){0,3} at \w++(?: dot \w++){1,3})"),
    )
]

# English, German, French and Spanish keywords that indicate the kind of the value that follows.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "write", "contact", "kontakt", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address", "serveur", "servidor"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
        "appelez",
        "llame",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social", "taxpayer", "ausweis", "sécurité", "dni"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
        "passwort",
        "contraseña",
    ),
    "harmless": (
        "order",
        "invoice",
        "version",
        "isbn",
        "sku",
        "commit",
        "checksum",
        "total",
        "date",
        "time",
        "page",
        "ticket",
        "build",
        "bestellung",
        "rechnung",
        "commande",
        "facture",
        "pedido",
        "factura",
    ),
}
_CONTEXT_KEYWORD_SETS = [frozenset(keywords) for keywords in CONTEXT_KEYWORDS.values()]
_CONTEXT_CHARACTERS = 48
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGIT_GROUP = re.compile(r"[0-9]+")
_YEAR = r"(?:19|20)\d\d"
_DATE = re.compile(
    rf"{_YEAR}([./-])[01]\d\1[0-3]\d|[0-3]?\d([./-])[0-3]?\d\2{_YEAR}|{_YEAR} ?- ?{_YEAR}"
)
_CHAR_SHAPE_TABLE = str.maketrans(
    string.ascii_lowercase + string.ascii_uppercase + string.digits,
    "a" * 26 + "A" * 26 + "0" * 10,
)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_checksum(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_valid_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or "0") <= 255


def _find_emails(line: str) -> Iterator[Span]:
    """Yield email spans by scanning backwards from `@`, since a left-to-right search is quadratic in word length."""
    min_start = 0
    for match in _EMAIL_DOMAIN.finditer(line):
        start = min_start + len(
            line[min_start : match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < match.start():
            yield Span(start, match.end(), "email")
        min_start = match.end() if start < match.start() else match.start() + 1


def has_no_pii_markers(line: str) -> bool:
    """Return True if `line` has no trigger character, known secret key prefix or spelled-out " dot "."""
    return not _PII_TRIGGER_CHARS.search(line) and not any(
        marker in line for marker in (*SECRET_KEY_PREFIXES, " dot ")
    )


def find_rule_spans(line: str) -> Iterator[Span]:
    """Yield spans for emails, IPv4 addresses, Luhn-valid card numbers and phone numbers with a country code."""
    if not _PII_TRIGGER_CHARS.search(line):
        return
    yield from _find_emails(line)
    for match in _IP.finditer(line):
        if all(map(_is_valid_octet, match[0].split("."))):
            yield Span(*match.span(), "ip")
    for match in _CARD.finditer(line):
        if 12 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19 and passes_luhn(
            digits
        ):
            yield Span(*match.span(), "card")
    for match in _PHONE.finditer(line):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            yield Span(*match.span(), "phone")


def candidates(line: str) -> list[Span]:
    """Return sorted, deduplicated candidate spans, skipping patterns that cannot match `line`."""
    patterns = _CANDIDATE_PATTERNS[
        0 if _PII_TRIGGER_CHARS.search(line) else -2 : None if " dot " in line else -1
    ]
    return sorted(
        {
            Span(*match.span(1), kind)
            for kind, pattern in patterns
            for match in pattern.finditer(line)
        }
    )


def _format_features(value: str, kind: str) -> list[float]:
    shape = value.translate(_CHAR_SHAPE_TABLE)
    digit_groups = _DIGIT_GROUP.findall(value)
    digits = "".join(digit_groups)
    return [
        *(kind == known_kind for known_kind in KINDS),
        len(value),
        len(digits),
        *(shape.count(char) / len(value) for char in "0aA"),
        *(value.count(char) for char in " .-:/_(["),
        value.startswith("+"),
        value.startswith("0"),
        value.startswith(SECRET_KEY_PREFIXES),
        "::" in value,
        len(digit_groups),
        len(digit_groups[0]) if digit_groups else 0,
        len(digit_groups[-1]) if digit_groups else 0,
        max(map(len, digit_groups), default=0),
        sum(map(str.__ne__, shape, shape[1:])) / len(value),
        -sum(
            n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
        ),
        not value.strip(string.hexdigits),
        kind == "card" and passes_luhn(digits) and digits[0] in "23456",
        kind == "iban" and iban_checksum(value.replace(" ", "")) == 1,
        kind == "ip" and all(map(_is_valid_octet, digit_groups)),
        bool(_DATE.match(value)),
    ]


def _context_features(before: str, after: str, kind: str) -> list[float]:
    preceding_words = _LETTERS.findall(before.lower())[::-1]
    keyword_distances = {
        category: next(
            (i for i, word in enumerate(preceding_words) if word in keywords),
            _CONTEXT_CHARACTERS,
        )
        for category, keywords in zip(CONTEXT_KEYWORDS, _CONTEXT_KEYWORD_SETS)
    }
    prev_char = before.rstrip(" \"'")[-1:]
    next_char = after.lstrip(" .-,/")[:1]
    return [
        *keyword_distances.values(),
        keyword_distances[kind],
        prev_char == "=",
        prev_char == ":",
        prev_char.isdigit(),
        before.endswith(("#", "$", "€", "v")),
        before.endswith(("/", ".", "-", ",")),
        before.endswith(('"', "'")),
        next_char.isdigit(),
        after.startswith("@"),
        after.startswith(("/", ":", "-", "@"))
        or after[:1] in (".", ",")
        and after[1:2].isalnum(),
    ]


def features(line: str, span: Span) -> list[float]:
    """Return the format features of the value in `span`, followed by features of its surrounding context."""
    before = line[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    after = line[span.end : span.end + 4]
    return _format_features(line[span.start : span.end], span.kind) + _context_features(
        before, after, span.kind
    )
