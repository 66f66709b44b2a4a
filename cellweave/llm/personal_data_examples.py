"""Synthetic sentences containing PII or non-PII look-alikes, used to train the default model.

All values are randomly generated, not taken from real people. Annotated text from the target
corpus produces a better model, when available.
"""

import random
import string
from collections.abc import Iterator

# Template placeholders: # is a digit, N a digit from 2 to 9, ~ a hex digit, ? a letter or digit,
# ^ an uppercase letter or digit, and W a word. A trailing L is a valid Luhn check digit, and a
# trailing X an invalid one.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "N": "23456789",
    "~": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
    "^": string.ascii_uppercase + string.digits,
    "W": "the of and river garden north alpha blue stone winter note page über été maple".split(),
}
_DATE_TEMPLATES = ["19##-0N-1#", "1#/0N/19##", "N.N.200#", "0N-1#-19##"]

# Each entry is (kind, context prefixes, value templates). The kind is None for negative examples.
_EXAMPLE_TEMPLATES = [
    (
        "email",
        ["", "mail ", "contact: "],
        ["W [at] W [dot] org", "W.W(at)W.com", "W## (at) W dot net"],
    ),
    (
        "ip",
        ["", "address ", "from "],
        ["2001:db8:~~~~:~~~:~~~~:~~~~:~~:~~~~", "fe80::~~~~:~~~~:~~~"],
    ),
    ("card", ["", "card ", "paid with "], ["37############L", "34## ###### ####L"]),
    (
        "card",
        ["card 12 ", "2024 ", "7 1999 "],
        ["4##############L", "5### #### #### ###L"],
    ),
    (
        "phone",
        ["", "call ", "Tel. ", "phone: "],
        ["(N##) N##-####", "N##-N##-####", "N##.N##.####"],
    ),
    (
        "phone",
        ["call ", "Tel. ", "mobile: ", "fax "],
        ["N#########", "0N# #### ####", "0N##/######"],
    ),
    ("national_id", ["", "SSN ", "social security number: "], ["N##-##-####"]),
    ("national_id", ["SSN ", "tax id "], ["N## ## ####"]),
    (
        "iban",
        ["", "IBAN ", "account: "],
        ["DE## #### #### #### #### ##", "GB##ABCD" + "#" * 14],
    ),
    ("birth_date", ["born ", "born on ", "date of birth: ", "DOB "], _DATE_TEMPLATES),
    (
        "secret",
        ['token = "', "api_key=", "secret: ", "Bearer ", "password = '", "access key "],
        ["~" * 32, "~" * 40, "~" * 64, "?" * 24, "?" * 40, "^" * 20],
    ),
    ("secret", [""], ["ghp_" + "?" * 36, "sk-" + "?" * 32]),
    (None, ["", "commit ", "sha256: ", "checksum = "], ["~" * 32, "~" * 40, "~" * 64]),
    (
        None,
        ["", "see ", "path = "],
        ["W/W/W-20##/W", "W_W_W_W#", "W-W-W-W-##", "WWWW#"],
    ),
    (None, ["", "id ", "ref: "], ["~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~"]),
    (None, ["", "on ", "updated ", "published: "], _DATE_TEMPLATES),
    (
        None,
        ["", "version ", "v", "build "],
        ["#.#.N###.##", "#.##.N##", "10.0.1####.N###"],
    ),
    (
        None,
        ["order ", "invoice no. ", "serial: ", "part ", "tracking "],
        ["N##-N##-####", "N##-##-####"],
    ),
    (
        None,
        ["", "order ", "total ", "at "],
        ["N#######", "N#########", "1############", "N## ### ###"],
    ),
    (
        None,
        ["", "ISBN ", "number "],
        ["978-#-###-#####-#", "N##############X", "N### #### #### ###X"],
    ),
    (
        None,
        ["", "in ", "page ", "call ", "card "],
        ["##", "19##", "N##", "19##-20##", "## ## ##", "+N.##"],
    ),
    (None, ["", "at ", "from "], ["1#:3#:0#", "0#:1#:2#"]),
    (None, ["", "model ", "part "], ["AB##^^^^^^^^"]),
]


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[dict]:
    """Yield records with a ``text`` and its labelled ``spans`` (``kind``, ``start``, ``end``)."""
    rng = random.Random(seed)

    def generate_filler() -> str:
        return " ".join(rng.choices(_PLACEHOLDER_ALPHABETS["W"], k=rng.randrange(8)))

    for _ in range(count):
        kind, prefixes, templates = rng.choice(_EXAMPLE_TEMPLATES)
        before = f"{generate_filler()}{rng.choice([' ', ' ', '. ', ', ', ' | '])}{rng.choice(prefixes)}"
        value = _fill_template(rng.choice(templates), rng)
        spans = [{"kind": kind, "start": len(before), "end": len(before) + len(value)}]
        after = rng.choice([" ", " ", ". ", ", ", '" ', "\n"]) + generate_filler()
        yield {"text": before + value + after, "spans": spans if kind else []}


def _fill_template(template: str, rng: random.Random) -> str:
    body = template.rstrip("LX")
    value = "".join(rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in body)
    if body == template:
        return value
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    check_digit_error = rng.randrange(1, 10) if template.endswith("X") else 0
    return f"{value}{(check_digit_error - luhn_sum) % 10}"
