"""Synthetic training examples for the PII classifier, requiring no manual labels or real personal data.

Synthetic PII values and non-PII lookalikes are inserted into ordinary lines, with or without a preceding
context keyword. All values come from a seeded random number generator.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from random import Random

from wayline.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    SECRET_KEY_PREFIXES,
    Span,
    iban_checksum,
    passes_luhn,
    find_rule_spans,
)

Example = tuple[str, list[Span]]

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "!": string.ascii_uppercase + "234567",
}

# In a template, each `_PLACEHOLDER_ALPHABETS` key expands to a character from its alphabet, and `B` to an octet (0-255).
_STANDALONE_FORMATS = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~##(at)~~~~.org",
        "~~~~~~ @ ~~~~~.net",
        "~~~~[AT]~~~~~~~ dot de",
        "~~~~~ at ~~~~~~ dot org",
        "~~~ dot ~~~~~ at ~~~~ dot com",
    ),
    "ip": (
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "2001:&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&",
        "2a0#:&&&&:&&::&&&&",
        "fe80::&&&&:&&&&",
    ),
    "phone": (
        "(###) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (###) %##-####",
        "+1-%##-%##-####",
        "+## %## #######",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "0%## #######",
        "0%#/########",
        "(0%#) #### ####",
    ),
    "national_id": ("###-##-####",),
    "secret": (
        "*" * 32,
        "*" * 40,
        "AKIA" + "!" * 16,
        "ASIA" + "!" * 16,
        *(prefix + "*" * 30 for prefix in SECRET_KEY_PREFIXES),
        "*" * 300,
        ".".join("*" * n for n in (36, 120, 43)),
    ),
}
# These formats count as PII only when preceded by a context keyword of the same kind.
_CONTEXT_DEPENDENT_FORMATS = {
    "phone": ("%#########", "%## ### ###", "%##-####", "%## ## ## ##"),
    "national_id": ("#########", "### ## ####"),
    "secret": (
        "&" * 18,
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "&" * 200,
        "^~~~~~##",
        "~~~~##~~",
        "~~~~~~###",
        "*" * 10,
        "*" * 14,
    ),
}
_NON_PII_FORMATS = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "19##-20##",
    "1#:%#:0#",
    "20##-0%-2# 1#:0#",
    "%#.%##.###",
    "% ### ###",
    "#.#.#",
    "#.#.####.#",
    "978-#-###-#####-#",
    "%" + "#" * 6,
    "%" + "#" * 9,
    "%" + "#" * 12,
    "%" + "#" * 15,
    "#" * 9,
    "# ## # ## ## #",
    "%#.######",
    "####-####",
    "^^##-####",
    "^^############",
    "&" * 8,
    "&" * 32,
    "&" * 40,
    "&" * 64,
    "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    "~" * 7,
    "~" * 18,
    "^" + "~" * 21,
    "^" * 17,
    "^" * 21,
    "^~~~~~^~~~~~~^~~~~",
    "~~~##",
    "^^###",
    "^~~~~~##",
    "~~~~~~###",
    "~~~~~_~~~~~~_~~~~#",
    "~~~~-~~~~~~-~~~~~-20##",
    "https://~~~~~.org/~~~~/~~~~~~-~~~~/####",
    "~~~/~~~~~/~~~~~~#/~~~~",
)
_CARD_FORMATS = (
    "4###############",
    "5### #### #### ####",
    "4###-####-####-####",
    "5###.####.####.####",
    "37## ###### #####",
)
_ACCOUNT_FORMATS = ("#" * 18, "#" * 20, "^^^^" + "#" * 10)
_KEYWORD_SEPARATORS = (" ", ": ", "=", " = ", ' = "', ': "', " is ", " no. ")


def _fill_template(random: Random, template: str) -> str:
    if "B" in template and "." in template:
        return "".join(
            str(random.randrange(256)) if char == "B" else char for char in template
        )
    return "".join(
        random.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in template
    )


def _generate_card_number(random: Random) -> str:
    template = random.choice(_CARD_FORMATS)
    while not passes_luhn(
        "".join(filter(str.isdigit, number := _fill_template(random, template)))
    ):
        pass
    return number


def _generate_iban(random: Random) -> str:
    country = random.choice(("DE", "FR", "ES", "NL"))
    account = _fill_template(random, random.choice(_ACCOUNT_FORMATS))
    iban = f"{country}{98 - iban_checksum(f'{country}00{account}'):02}{account}"
    return random.choice(("", " ")).join(
        iban[start : start + 4] for start in range(0, len(iban), 4)
    )


def _generate_non_pii_value(random: Random) -> str:
    """Generate a non-PII value, resampling if it happens to match a PII rule (e.g. a valid card number)."""
    while any(
        find_rule_spans(
            value := _fill_template(random, random.choice(_NON_PII_FORMATS))
        )
    ):
        pass
    return value


def _add_keyword_context(
    random: Random, keywords: Sequence[str], value: str, probability: float = 1
) -> tuple[str, str, str]:
    """Return `(prefix, value, suffix)`, with one of `keywords` in the prefix at the given `probability`."""
    if random.random() >= probability:
        return "", value, ""
    keyword = random.choice((str.lower, str.title, str.upper))(random.choice(keywords))
    separator = random.choice(_KEYWORD_SEPARATORS)
    return keyword + separator, value, '"' * separator.endswith('"')


def _generate_surrogate(
    random: Random, words: Sequence[str]
) -> tuple[str, str, str, str | None]:
    """Return `(prefix, value, suffix, kind)` for one synthetic value. `kind` is None for non-PII values."""
    random_value = random.random()
    if random_value < 0.5:
        return (
            *_add_keyword_context(
                random,
                random.choice((CONTEXT_KEYWORDS["harmless"], words)),
                _generate_non_pii_value(random),
                0.6,
            ),
            None,
        )
    if random_value < 0.53:
        return (
            f"{random.choice(CONTEXT_KEYWORDS['secret'])} ",
            random.choice(words) + _fill_template(random, "~" * 12),
            "",
            None,
        )
    if random_value < 0.55:
        url_templates = (
            "~~~~~://~~~~:",
            random.choice(_CONTEXT_DEPENDENT_FORMATS["secret"]),
            "@~~~~~.net/~~",
        )
        return (
            *(_fill_template(random, template) for template in url_templates),
            "secret",
        )
    if random_value < 0.7:
        kind = random.choice(list(_CONTEXT_DEPENDENT_FORMATS))
        return (
            *_add_keyword_context(
                random,
                CONTEXT_KEYWORDS[kind],
                _fill_template(random, random.choice(_CONTEXT_DEPENDENT_FORMATS[kind])),
            ),
            kind,
        )
    kind = random.choice([*_STANDALONE_FORMATS, "phone", "secret", "card", "iban"])
    checksum_generators = {"card": _generate_card_number, "iban": _generate_iban}
    value = (
        checksum_generators[kind](random)
        if kind in checksum_generators
        else _fill_template(random, random.choice(_STANDALONE_FORMATS[kind]))
    )
    return *_add_keyword_context(random, CONTEXT_KEYWORDS[kind], value, 0.4), kind


def generate_synthetic_examples(
    source_lines: Sequence[str], n_examples: int, *, seed: int = 0
) -> Iterator[Example]:
    """Yield `(line, PII spans)` pairs, each built by inserting one or two surrogates into a source line excerpt."""
    random = Random(seed)
    sentences = [
        words for source_line in source_lines if (words := source_line.split())
    ] or [["text"]]
    for _ in range(n_examples):
        words = random.choice(sentences)
        insert_index = random.randrange(len(words) + 1)
        line = "".join(
            f"{word} " for word in words[max(insert_index - 8, 0) : insert_index]
        )
        spans = []
        for _ in range(1 + (random.random() < 0.2)):
            prefix, value, suffix, kind = _generate_surrogate(random, words)
            if kind:
                spans.append(Span(len(line + prefix), len(line + prefix + value), kind))
            line += prefix + value + suffix + random.choice((" ", " ", " ", ". ", ", "))
        yield (line + " ".join(words[insert_index : insert_index + 8])).rstrip(), spans
