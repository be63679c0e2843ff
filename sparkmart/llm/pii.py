"""PII detection and masking by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, URL schemes, digit patterns such
as "+4" or "1.2", and account keywords. A small parser expands each anchor to a full candidate and
validates it. Within a kind, candidates are leftmost and non-overlapping, and an invalid candidate
is discarded without retrying its substrings. Every parser runs in linear time.
"""

import re
import string
from collections.abc import Callable, Iterable
from functools import cache, partial
from ipaddress import AddressValueError, IPv6Address
from itertools import product
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from sparkmart.llm.documents import column, to_utf8_bytes
from sparkmart.llm.workers import make_batch_udf

# Base kinds match a single simple pattern; the rest need a scheme, a keyword or a richer grammar.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account", "ipv6", "spelled_email")


class Span(NamedTuple):
    """A PII match, located by code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    start: int
    end: int
    is_valid: bool


# Arguments: text, anchor start, anchor end, and the first offset not consumed by the same kind.
Parser = Callable[[str, int, int, int], Candidate | None]


def detect_pii(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and PII `spans` (`kind`, `start`, `end`), sorted by start, then kind.

    Spans of different kinds may overlap. Null or empty text has no spans. Invalid UTF-8 is decoded
    as U+FFFD. Each row's full text is scanned independently and other columns are ignored, so
    duplicate rows are preserved and empty input produces empty output.
    """
    spans_schema = "array<struct<kind: string, start: int, end: int>>"
    find_spans_udf = make_batch_udf(docs.sparkSession, _find_spans_batch, spans_schema)
    return docs.select(
        column(id_col), find_spans_udf(to_utf8_bytes(text_col)).alias("spans")
    )


def mask_pii(
    docs: DataFrame, kinds: Iterable[str] = KINDS, text_col: str = "text"
) -> DataFrame:
    """Replace PII spans of the given kinds with placeholders such as <EMAIL>.

    Overlapping spans merge into one placeholder, named after the first. Null text stays null.
    """
    mask_udf = make_batch_udf(
        docs.sparkSession, partial(_mask_batch, frozenset(kinds)), "string"
    )
    return docs.withColumn(
        text_col, when(column(text_col).isNotNull(), mask_udf(to_utf8_bytes(text_col)))
    )


def find_spans(text: bytes) -> list[Span]:
    """Return the PII spans in a UTF-8 encoded text."""
    # Lowercasing bytes only affects A-Z, so character offsets are preserved.
    lowered = text.lower().decode(errors="replace")
    spans, free_from = [], dict.fromkeys(KINDS, 0)
    for last_index, (length, parsers) in _build_anchor_automaton().iter(lowered):
        start = last_index + 1 - length
        end = last_index + 1
        for kind, parse in parsers:
            if start >= free_from[kind] and (
                candidate := parse(lowered, start, end, free_from[kind])
            ):
                free_from[kind] = candidate.end
                if candidate.is_valid:
                    spans.append(Span(kind, candidate.start, candidate.end))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_spans_batch(texts: list[bytes]) -> list[list[Span]]:
    return list(map(find_spans, texts))


def _mask_batch(kinds: frozenset[str], texts: list[bytes]) -> list[str]:
    masked = []
    for text in texts:
        decoded = text.decode(errors="replace")
        parts = []
        cursor = 0
        for kind, start, end in find_spans(text):
            if kind in kinds:
                if start >= cursor:
                    parts += [decoded[cursor:start], f"<{kind.upper()}>"]
                cursor = max(cursor, end)
        masked.append("".join([*parts, decoded[cursor:]]))
    return masked


_ALPHANUMERIC = frozenset(string.ascii_lowercase + string.digits)
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_DOMAIN_RE = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_OBFUSCATED_DOMAIN_RE = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[a-z0-9-]++)++"
)
# IPv6 host addresses start with four hex digits, which rules out times and slice expressions.
_IPV6_RE = re.compile(r"(?<!\w)[0-9a-f]{4}:[0-9a-f:.]{0,39}[0-9a-f](?![:.]{0,2}\w)")
_IPV4_RE = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD_NUMBER_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_NUMBER_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_BODY_RE = re.compile(r"""[^\s<>"`]*[^\s<>"`.,;:!?')\]}]""")
_HOST_RE = re.compile(r"(?:[^/@]*@)?(?:[\w-]++(?:\.[\w-]++)++|\[[0-9a-f:]++\]?)")
_HANDLE_RE = re.compile(r"[a-z][a-z0-9_]{2,29}+(?![\w@-]|\.\w)")
_LABEL_SUFFIX_PATTERN = r"(?: (?:number|no\.?|id))?[ :=#]{1,3}"
_IBAN_RE = re.compile(
    _LABEL_SUFFIX_PATTERN + r"([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})"
)
_ACCOUNT_NUMBER_RE = re.compile(
    _LABEL_SUFFIX_PATTERN + r"([0-9](?:[ -]?[0-9]){5,19}+)(?!\w)"
)
_USERNAME_RE = re.compile(r" ?[:=] ?([a-z0-9][a-z0-9_.-]{1,30}[a-z0-9])(?![\w@])")
# Digit sum of 2 * d for each digit d.
_LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _parse_email(text: str, start: int, end: int, free_from: int) -> Candidate | None:
    local_start = _find_run_start(text, start, free_from, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN_RE.match(text, end) if local_start < start else None
    return domain and Candidate(local_start, domain.end(), True)


def _parse_obfuscated_email(
    text: str, start: int, end: int, free_from: int
) -> Candidate | None:
    local_end = start - (text[start - 1 : start] == " ")
    local_start = _find_run_start(text, local_end, free_from, _EMAIL_LOCAL_CHARS)
    domain = _OBFUSCATED_DOMAIN_RE.match(text, end) if local_start < local_end else None
    return domain and Candidate(local_start, domain.end(), True)


def _parse_ipv6(text: str, start: int, end: int, free_from: int) -> Candidate | None:
    match = _IPV6_RE.match(text, max(end - len("2001:"), free_from))
    return match and Candidate(*match.span(), _is_ipv6(match[0]))


def _parse_ipv4(text: str, start: int, end: int, free_from: int) -> Candidate | None:
    match = _IPV4_RE.match(text, _find_run_start(text, start, free_from, string.digits))
    if match is None:
        return None
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    return Candidate(
        *match.span(), all(len(octet) == 3 and octet <= "255" for octet in octets)
    )


def _parse_card(text: str, start: int, end: int, free_from: int) -> Candidate:
    match = _CARD_NUMBER_RE.match(text, start)
    digits = match[0].replace(" ", "").replace("-", "")
    return Candidate(*match.span(), 14 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, start: int, end: int, free_from: int) -> Candidate | None:
    match = _PHONE_NUMBER_RE.match(text, start)
    return match and Candidate(
        *match.span(), 10 <= sum(map(str.isdigit, match[0])) <= 15
    )


def _parse_url(text: str, start: int, end: int, free_from: int) -> Candidate | None:
    match = _URL_BODY_RE.match(text, end)
    return match and Candidate(start, match.end(), _HOST_RE.match(match[0]) is not None)


def _parse_handle(text: str, start: int, end: int, free_from: int) -> Candidate | None:
    is_word_start = start == 0 or text[start - 1] in string.whitespace + "(\"'"
    match = _HANDLE_RE.match(text, end) if is_word_start else None
    return match and Candidate(start, match.end(), True)


def _parse_after_keyword(
    value: re.Pattern, text: str, start: int, end: int, free_from: int
) -> Candidate | None:
    match = None if text[start - 1 : start].isalnum() else value.match(text, end)
    return match and Candidate(*match.span(1), True)


def _parse_iban(text: str, start: int, end: int, free_from: int) -> Candidate | None:
    """Parse an IBAN up to the first word boundary with a valid checksum, as words may follow it."""
    candidate = _parse_after_keyword(_IBAN_RE, text, start, end, free_from)
    for stop in range(candidate.start + 15, candidate.end + 1) if candidate else ():
        iban = text[candidate.start : stop].replace(" ", "")
        numeric_iban = int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]))
        if (
            len(iban) >= 15
            and not text[stop : stop + 1].isalnum()
            and numeric_iban % 97 == 1
        ):
            return Candidate(candidate.start, stop, True)
    return None


def _find_run_start(
    text: str, pos: int, min_pos: int, allowed_chars: Iterable[str]
) -> int:
    """Return the start of the run of allowed characters before `pos`, no lower than `min_pos`."""
    while pos > min_pos and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _is_ipv6(candidate: str) -> bool:
    try:
        IPv6Address(candidate)
    except AddressValueError:
        return False
    return True


def _passes_luhn(digits: str) -> bool:
    reversed_digits = [int(digit) for digit in reversed(digits)]
    return (
        sum(reversed_digits[::2])
        + sum(_LUHN_DOUBLES[digit] for digit in reversed_digits[1::2])
    ) % 10 == 0


def _build_digit_anchors(*separators: str) -> list[str]:
    return [
        "".join(parts) for parts in product(string.digits, separators, string.digits)
    ]


_RULES: list[tuple[str, Iterable[str], Parser]] = [
    ("email", ["@"], _parse_email),
    ("ip", _build_digit_anchors("."), _parse_ipv4),
    ("card", _build_digit_anchors("", " ", "-"), _parse_card),
    ("phone", [f"+{digit}" for digit in string.digits], _parse_phone),
    ("url", ["http://", "https://", "ftp://", "sftp://", "ssh://"], _parse_url),
    ("account", ["@"], _parse_handle),
    ("account", ["iban"], _parse_iban),
    (
        "account",
        ["account", "acct", "ssn"],
        partial(_parse_after_keyword, _ACCOUNT_NUMBER_RE),
    ),
    (
        "account",
        ["username", "user name", "login"],
        partial(_parse_after_keyword, _USERNAME_RE),
    ),
    ("ipv6", [f"{digit:x}:" for digit in range(16)], _parse_ipv6),
    ("spelled_email", ["[at]", "(at)", "{at}"], _parse_obfuscated_email),
]


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, anchors, parser in _RULES:
        for anchor in anchors:
            _, parsers = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*parsers, (kind, parser))))
    automaton.make_automaton()
    return automaton
