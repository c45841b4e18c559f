"""Rule-based PII matching, candidate span generation and feature extraction."""

import ipaddress
import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_OBFUSCATED_AT_DOMAIN = re.compile(
    r"(?: ?[\[({]at[\])}] ?| at | @ |%40)[a-z0-9-]{1,63}"
    r"(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[a-z][a-z0-9-]{1,62}){1,5}",
    re.IGNORECASE | re.ASCII,
)
_NUMBERS = re.compile(r"[+(0-9](?:[ ().+-]{0,2}[0-9])+")
_DEFANGED_IP = re.compile(r"[0-9][0-9]{0,2}(?:\[?\.\]?[0-9]{1,3}){3}")
_COLON_GROUPS = re.compile(r":[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){1,7}")
_IBAN_START = re.compile(r"[A-Z][A-Z][0-9]{2}(?=((?: ?[A-Z0-9]){11,30}))")
_LONG_TOKEN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}={0,2}")
_CHUNK = re.compile(r"[^ ]+")
_DIGIT_GROUP = re.compile(r"[0-9]+")
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_MAX_CHUNKS = 6
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 4

# Allowed digit counts for each numeric PII kind.
_DIGIT_COUNT_RANGES = {
    "card": range(12, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}

# Common formats for each PII kind.
_TYPICAL_FORMATS = {
    "email": re.compile(r"(?i).*(?:[\[({]at[\])}]|@|%40|\bdot\b).*[a-z]{2}"),
    "ip": re.compile(r"[0-9]+(?:\[?\.\]?[0-9]+){3}|[0-9A-Fa-f]{4}:.*[0-9A-Fa-f]"),
    "card": re.compile(r"[2-6]\d{3}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"),
    "phone": re.compile(r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
    "ssn": re.compile(r"\d{3}([ -])\d{2}\1\d{4}"),
    "iban": re.compile(r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})+(?: ?[A-Z0-9]{1,3})?"),
    "secret": re.compile(r"(?:AKIA|AIza|gh[pos]_|sk[_-]|xox[abp]-).*"),
}

# Keywords that typically precede each PII kind, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("contact", "email", "mail", "write"),
    "ip": ("address", "client", "host", "ip"),
    "card": ("amex", "card", "carte", "kreditkarte", "mastercard", "tarjeta", "visa"),
    "phone": (
        "call",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("security", "ssn", "taxpayer"),
    "iban": ("account", "compte", "cuenta", "iban", "konto"),
    "secret": ("apikey", "bearer", "key", "passwd", "password", "secret", "token"),
}
NON_PII_KEYWORDS = (
    "build",
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sha",
    "sku",
    "ticket",
    "timestamp",
    "total",
    "tracking",
    "version",
)


def find_base_spans(text: str) -> list[Span]:
    """Return the spans matched by strict patterns and checksums alone, in linear time."""
    spans = [
        ("email", *span)
        for span in _find_left_extended_matches(text, _AT_DOMAIN, _LOCAL_PART_CHARS)
    ]
    spans += [
        ("ip", *m.span()) for m in _DOTTED_QUAD.finditer(text) if _is_valid("ip", m[0])
    ]
    spans += [
        ("card", *m.span()) for m in _CARD.finditer(text) if _is_valid("card", m[0])
    ]
    spans += [
        ("phone", *m.span()) for m in _PHONE.finditer(text) if _is_valid("phone", m[0])
    ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and most are false positives."""
    for pattern in (_AT_DOMAIN, _OBFUSCATED_AT_DOMAIN):
        yield from (
            ("email", *span)
            for span in _find_left_extended_matches(text, pattern, _LOCAL_PART_CHARS)
        )
    yield from (("ip", *match.span()) for match in _DEFANGED_IP.finditer(text))
    yield from (
        ("ip", *span)
        for span in _find_left_extended_matches(text, _COLON_GROUPS, string.hexdigits)
    )
    for match in _NUMBERS.finditer(text):
        yield from _find_number_spans(list(_CHUNK.finditer(text, *match.span())))
    for match in _IBAN_START.finditer(text):
        ends = (chunk.end() for chunk in _CHUNK.finditer(text, *match.span(1)))
        yield from (
            ("iban", match.start(), end) for end in ends if end - match.start() >= 15
        )
    for match in _LONG_TOKEN.finditer(text):
        if _DIGIT_GROUP.search(match[0]):
            yield "secret", *match.span()


def extract_span_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Return a span's feature vector: one-hot kind, format features and context features."""
    return [
        *(float(kind == pii_kind) for pii_kind in PII_KINDS),
        *map(float, _format_features(kind, text[start:end])),
        *map(float, _context_features(text, kind, start, end)),
    ]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_left_extended_matches(
    text: str, suffix_pattern: re.Pattern, prefix_chars: str
) -> Iterator[tuple[int, int]]:
    """Yield spans of ``suffix_pattern`` matches, extended left over one or more ``prefix_chars``.

    This avoids quadratic time: a regex starting with the prefix would be retried at every position
    in a long run of those characters.
    """
    min_start = 0
    for match in suffix_pattern.finditer(text):
        start = min_start + len(text[min_start : match.start()].rstrip(prefix_chars))
        min_start = match.start()
        if start < match.start():
            yield start, match.end()
            min_start = match.end()


def _find_number_spans(chunks: list[re.Match]) -> Iterator[Span]:
    """Yield candidates from every short run of chunks, since separate numbers may be adjacent."""
    digit_counts = [len(_extract_digits(chunk[0])) for chunk in chunks]
    for first, chunk in enumerate(chunks):
        for last in range(first, min(first + _MAX_CHUNKS, len(chunks))):
            total_digits = sum(digit_counts[first : last + 1])
            kinds = (
                kind
                for kind, allowed_counts in _DIGIT_COUNT_RANGES.items()
                if total_digits in allowed_counts
            )
            yield from ((kind, chunk.start(), chunks[last].end()) for kind in kinds)


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT_GROUP.findall(value))


def _is_valid(kind: str, value: str) -> bool:
    """Return whether the value passes the checksum or range checks for its kind, if any."""
    digits = _extract_digits(value)
    if kind == "card":
        return (
            len(digits) in _DIGIT_COUNT_RANGES["card"] and luhn_remainder(digits) == 0
        )
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "ssn":
        return (
            "001" <= digits[:3] < "900" and digits[3:5] != "00" and digits[5:] != "0000"
        )
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "ip" and ":" in value:
        return _is_ipv6(value)
    if kind == "ip":
        octets = (octet.lstrip("0").zfill(3) for octet in _DIGIT_GROUP.findall(value))
        return all(len(octet) == 3 and octet <= "255" for octet in octets)
    return True


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _format_features(kind: str, value: str) -> list[float]:
    group_lengths = [len(group) for group in _DIGIT_GROUP.findall(value)] or [0]
    return [
        _is_valid(kind, value),
        _TYPICAL_FORMATS[kind].fullmatch(value) is not None,
        len(value),
        len(set(value)),
        sum(group_lengths),
        sum(map(str.isupper, value)),
        *map(value.count, " -.:(/"),
        value.count("(") - value.count(")"),
        "+(0".find(value[0]),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        min(group_lengths),
    ]


def _context_features(text: str, kind: str, start: int, end: int) -> list[float]:
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    preceding_words = _CONTEXT_WORD.findall(_DIGIT_GROUP.split(before)[-1].lower())[
        ::-1
    ][:_CONTEXT_WORDS]

    def distance_to_keyword(keywords: tuple[str, ...]) -> int:
        return next(
            (i for i, word in enumerate(preceding_words) if word in keywords),
            _CONTEXT_WORDS,
        )

    return [
        distance_to_keyword(CONTEXT_KEYWORDS[kind]),
        distance_to_keyword(NON_PII_KEYWORDS),
        before[-1:].isalnum() or before.endswith(("/", ".", "_")),
        after[:1].isalnum(),
        before.rstrip(" ().-")[-1:].isdigit(),
        after.lstrip(" ().-")[:1].isdigit(),
        before.rstrip(" \"'").endswith(("=", ":")),
    ]
