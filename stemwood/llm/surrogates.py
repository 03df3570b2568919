"""Generate keyed surrogates for PII that preserve its kind, format, script and gender.

A *format* lists the allowed choices at each position of a value. Successive attempts for an entity
follow a keyed permutation of all values in its format, so an unused value is always reached and
every candidate is well formed. Numbers have a fixed length. Names, addresses and secrets remain
valid when lengthened, so they grow after repeated collisions at their original length.
"""

import hmac
import math
import random
import unicodedata
from collections.abc import Sequence
from itertools import count
from string import digits, hexdigits

from stemwood.llm.name_lists import GIVEN_NAMES, SURNAME_ENDINGS
from stemwood.llm.person_names import folded, infer_gender
from stemwood.llm.pii_detection import IDENTIFIER_KINDS, iban_remainder, luhn_remainder

Format = list[Sequence[str]]

# Base number of collisions before an entity switches to a wider format, if its kind has one.
ATTEMPTS_PER_WIDTH = 15

# Classes of interchangeable characters: digits, and each script's vowels and consonants.
_CHAR_CLASSES = (
    digits,
    *("aeiou", "bcdfghjklmnpqrstvwxyz"),
    *("аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"),
    *("αεηιουω", "βγδζθκλμνξπρστφχψ"),
)
_CHAR_TO_CLASS = {char: members for members in _CHAR_CLASSES for char in members}
_SYLLABLES = {"latin": "la", "cyrillic": "ла", "greek": "λα"}
_HEX = hexdigits[:16]
_OCTETS = [str(number) for number in range(256)]
_OCTETS_BY_LENGTH = {1: _OCTETS[1:10], 2: _OCTETS[10:100], 3: _OCTETS[100:255]}
_IPV4_FORMAT = [_OCTETS[1:224], ".", _OCTETS, ".", _OCTETS, ".", _OCTETS[1:255]]
# Valid area, group and serial values for social security numbers.
_SSN_FORMAT = [
    [f"{area:03}" for area in range(1, 900) if area != 666],
    [f"{group:02}" for group in range(1, 100)],
    [f"{serial:04}" for serial in range(1, 10_000)],
]
# Only this many leading positions of a long value are permuted; the rest are sampled once.
_MAX_PERMUTED_POSITIONS = 40


def generate_surrogate(
    key: bytes, kind: str, value: str, attempt: int = 0, gender: int = 0
) -> str:
    """Generate a surrogate for an entity's value. The result depends only on the arguments.

    If ``gender`` is not specified for a given name, it is inferred from the name.
    """
    rng = random.Random(hmac.digest(key, f"{kind}:{value}".encode(), "sha256"))
    fmt = _infer_format(
        kind, value, (attempt // ATTEMPTS_PER_WIDTH).bit_length(), gender
    )
    candidate = _nth_permuted_value(fmt, rng, attempt)
    if kind == "card":
        return candidate + str(
            (luhn_remainder(value) - luhn_remainder(candidate + "0")) % 10
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{candidate}'):02}{candidate}"
    return candidate


def capacity_of(kind: str, value: str) -> float:
    """Return the number of values in an entity's widest format, or infinity if it is unbounded."""
    is_fixed = kind in (*IDENTIFIER_KINDS, "ipv4")
    return (
        float(math.prod(map(len, _infer_format(kind, value, 1, 0))))
        if is_fixed
        else math.inf
    )


def match_original_style(original: str, kind: str, surrogate: str) -> str:
    """Apply the separators and capitalization of the original mention to a surrogate."""
    if kind in ("ipv4", "secret"):
        return surrogate
    if kind in IDENTIFIER_KINDS:
        chars = iter(surrogate if original.islower() else surrogate.upper())
        return "".join(next(chars) if char.isalnum() else char for char in original)
    if original.isupper():
        return surrogate.upper()
    if surrogate.endswith("σ"):
        surrogate = surrogate[:-1] + "ς"
    template = original[:1] if kind == "given_name" else original
    upper_idx = {i for i, char in enumerate(template) if char.isupper()}
    return "".join(
        char.upper() if i in upper_idx else char for i, char in enumerate(surrogate)
    )


def _infer_format(kind: str, value: str, width: int, gender: int) -> Format:
    """Infer a value's format, excluding check digits. Width 0 matches the value most closely."""
    if kind == "ipv4":
        octets = (_OCTETS_BY_LENGTH[len(octet)] for octet in value.split("."))
        return (
            _IPV4_FORMAT
            if width
            else [part for octet in octets for part in (".", octet)][1:]
        )
    if kind == "ipv6":
        template = ":".join(["0000"] * 8) if width else value
        return [char if char == ":" else _HEX for char in template]
    if kind in IDENTIFIER_KINDS:
        formats = {
            "card": [value[0], *_format_from_text(value[1:-1])],
            "iban": _format_from_text(value[4:]),
            "ssn": _SSN_FORMAT,
        }
        return formats.get(kind) or [_HEX if kind == "mac" else digits] * len(value)
    if kind == "secret":
        if value.isdigit() or value.strip(hexdigits):
            return _format_from_text(value + "0" * width)
        return [_HEX.upper() if value.isupper() else _HEX] * (len(value) + width)
    script = unicodedata.name(value[0], "").partition(" ")[0].lower()
    padding = _format_from_text(
        _SYLLABLES.get(script, value[0] if value[0].isalpha() else "la") * width
    )
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return [*padding, *_format_from_text(address), [f".{tld}"]]
    if kind == "address":
        return [digits[1:], *_format_from_text(value[1:]), *padding]
    if kind == "given_name" and script in _SYLLABLES:
        names = [
            folded(name) for name in GIVEN_NAMES[script, gender or infer_gender(value)]
        ]
        if not width:
            return [[name for name in names if name != value]]
        prefixes, suffixes = (
            {name[part] for name in names} for part in (slice(2), slice(-3, None))
        )
        return [sorted(prefixes), *padding, sorted(suffixes)]
    endings = (
        end
        for end, implied_gender in SURNAME_ENDINGS.items()
        if implied_gender and value[2:].endswith(end)
    )
    ending = next(endings, "")
    return [*_format_from_text(value.removesuffix(ending)), *padding, [ending]]


def _nth_permuted_value(fmt: Format, rng: random.Random, n: int) -> str:
    """Return the ``n``-th value of a format under an affine permutation chosen by ``rng``."""
    sampled = [rng.choice(choices) for choices in fmt[_MAX_PERMUTED_POSITIONS:]]
    size = math.prod(map(len, fmt[:_MAX_PERMUTED_POSITIONS]))
    stride = next(
        step for step in count(rng.randrange(size)) if math.gcd(step, size) == 1
    )
    index = (rng.randrange(size) + n * stride) % size
    permuted = []
    for choices in fmt[:_MAX_PERMUTED_POSITIONS]:
        index, choice = divmod(index, len(choices))
        permuted.append(choices[choice])
    return "".join(permuted + sampled)


def _format_from_text(text: str) -> Format:
    return [_get_similar_chars(char) if char.isalnum() else char for char in text]


def _get_similar_chars(char: str) -> Sequence[str]:
    """Return the class of ``char``, falling back to nearby code points in its Unicode category."""
    char_class = _CHAR_TO_CLASS.get(unicodedata.normalize("NFD", char.casefold())[0])
    if char_class is None:
        nearby = map(chr, range(ord(char) & ~63, (ord(char) | 63) + 1))
        return [
            c for c in nearby if unicodedata.category(c) == unicodedata.category(char)
        ]
    return char_class.upper() if char.isupper() else char_class
