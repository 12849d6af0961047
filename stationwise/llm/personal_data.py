"""Detect PII by finding anchors in one Aho-Corasick pass and expanding them with small parsers."""

from __future__ import annotations

import ipaddress
import string
from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stationwise.llm.arrays import TextBatch
from stationwise.llm.corpus import (
    wrap_with_document_key,
    apply_text_udf,
    row_text,
    unwrap_with_results,
)
from stationwise.plans.scratch import compute_once

_DIGITS = string.digits
_ALNUM = string.ascii_letters + string.digits
_URL_CHARS = _ALNUM + "-._~:/?#@!$&*+,;=%"
# URL substrings that indicate a personal page or embedded credentials.
_PERSONAL_URL_MARKERS = (
    "@",
    "/~",
    "/u/",
    "/in/",
    "/user",
    "/profile",
    "email=",
    "token=",
    "password=",
)
# North American phone and social security number formats, where 9 matches any digit.
_PHONE_FORMATS = ("(999) 999-9999", "(999)999-9999", "999-999-9999", "999.999.9999")
_SSN_FORMATS = ("999-99-9999",)
_DIGIT_MASK_TABLE = str.maketrans(dict.fromkeys(_DIGITS, "9"))

# Parser result for an anchor: (start, end, is_valid), or None if nothing was consumed.
# Parsers take the text, the anchor's start and end, and `floor`, the end of their previous result.
type Reading = tuple[int, int, bool] | None


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `spans` of (kind, start, end) in code points, sorted by `KINDS` order and then start.

    Each kind is matched left to right without overlaps; different kinds may overlap. A candidate
    that fits the format but fails validation, such as the Luhn checksum, is skipped entirely. Null
    or empty texts have no spans. Runs in time linear in the text length.
    """
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )

    def scan_batch(texts: TextBatch) -> pa.Array:
        automaton = build_anchor_automaton()
        return pa.array(
            [scan_text(_decode_utf8(text), automaton) for text in texts.to_list()],
            pa.list_(span_type),
        )

    spans = apply_text_udf(
        scan_batch, "array<struct<kind: string, start: long, end: long>>", row_text()
    )
    return unwrap_with_results(
        compute_once(wrap_with_document_key(docs), "spans", spans), spans=col("spans")
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace the spans `find_personal_data` detects in `text` with placeholders like `<EMAIL>`.

    Overlapping spans are merged into one placeholder, named after the earliest span (the longest
    on ties). Null texts stay null.
    """

    def redact_text(text: str, automaton: ahocorasick.Automaton) -> str:
        parts, cursor = [], 0
        for kind, start, end in sorted(
            scan_text(text, automaton), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: TextBatch) -> pa.Array:
        automaton = build_anchor_automaton()
        return pa.array(
            [redact_text(_decode_utf8(text), automaton) for text in texts.to_list()],
            pa.string(),
        )

    text = when(
        col("row.text").isNotNull(), apply_text_udf(redact_batch, "string", row_text())
    )
    return unwrap_with_results(wrap_with_document_key(docs), text=text)


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor to its length and the indices of rules it triggers."""
    rules_by_anchor = defaultdict(list)
    for rule_idx, (_, _, anchors) in enumerate(_RULES):
        for anchor in set(anchors):
            rules_by_anchor[anchor].append(rule_idx)
    automaton = ahocorasick.Automaton()
    for anchor, rule_indices in rules_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), rule_indices))
    automaton.make_automaton()
    return automaton


def scan_text(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Return the (kind, start, end) PII spans in a single text."""
    matches, cursors = [], [0] * len(_RULES)
    for last_pos, (length, rule_indices) in automaton.iter(text):
        start = last_pos + 1 - length
        for rule_idx in rule_indices:
            kind, parse, _ = _RULES[rule_idx]
            floor = cursors[rule_idx]
            if start >= floor and (result := parse(text, start, last_pos + 1, floor)):
                match_start, cursors[rule_idx], is_valid = result
                if is_valid:
                    matches.append((KINDS.index(kind), match_start, cursors[rule_idx]))
    spans = []
    for kind, start, end in sorted(matches):
        if not spans or spans[-1][0] != KINDS[kind] or spans[-1][2] <= start:
            spans.append((KINDS[kind], start, end))
    return spans


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")


def _has_char_at(text: str, pos: int, chars: str) -> bool:
    return 0 <= pos < len(text) and text[pos] in chars


def _scan_right(text: str, pos: int, chars: str) -> int:
    while pos < len(text) and text[pos] in chars:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, chars: str, floor: int) -> int:
    while pos > floor and text[pos - 1] in chars:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, chars: str, separators: str, most: int = 0
) -> tuple[int, int]:
    """Scan groups of `chars` delimited by single separators; return (end offset, group count)."""
    end = _scan_right(text, pos, chars)
    count = int(end > pos)
    while (
        count
        and count != most
        and _has_char_at(text, end, separators)
        and _has_char_at(text, end + 1, chars)
    ):
        end = _scan_right(text, end + 1, chars)
        count = count + 1
    return end, count


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _match_number_format(text: str, start: int, formats: tuple[str, ...]) -> str:
    """Return the number at `start` if it fits one of `formats` and isn't part of a longer token."""
    for fmt in formats:
        end = start + len(fmt)
        if text[start:end].translate(_DIGIT_MASK_TABLE) == fmt:
            before = start - 1 - _has_char_at(text, start - 1, "-.")
            after = end + _has_char_at(text, end, "-.")
            return (
                ""
                if _has_char_at(text, before, _ALNUM)
                or _has_char_at(text, after, _ALNUM)
                else text[start:end]
            )
    return ""


def _match_email(text: str, start: int, end: int, floor: int) -> Reading:
    match_start = _scan_left(text, start, _ALNUM + "._%+-", floor)
    end, num_labels = _scan_groups(text, end, _ALNUM + "-", ".")
    return (match_start, end, True) if match_start < start and num_labels > 1 else None


def _match_ipv4(text: str, start: int, end: int, floor: int) -> Reading:
    end, count = _scan_groups(text, start, _DIGITS, ".", most=4)
    octets = (octet.lstrip("0") for octet in text[start:end].split("."))
    return (
        start,
        end,
        count == 4 and all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def _match_card(text: str, start: int, end: int, floor: int) -> Reading:
    end, _ = _scan_groups(text, start, _DIGITS, " -")
    digits = _extract_digits(text[start:end])
    luhn = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    return start, end, 13 <= len(digits) <= 19 and luhn % 10 == 0


def _match_international_phone(text: str, start: int, end: int, floor: int) -> Reading:
    end = _scan_left(text, _scan_right(text, end, _DIGITS + " ().-"), " ().-", start)
    return start, end, 9 <= len(_extract_digits(text[start:end])) <= 15


def _match_domestic_phone(text: str, start: int, end: int, floor: int) -> Reading:
    """Match a phone number with a plausible area code and no country code prefix."""
    if not (number := _match_number_format(text, start, _PHONE_FORMATS)):
        return None
    has_country_code = (
        text[max(0, start - 5) : start].rstrip(_DIGITS + " ").endswith("+")
    )
    return (
        start,
        start + len(number),
        _extract_digits(number)[0] > 1 and not has_country_code,
    )


def _match_ipv6(text: str, start: int, end: int, floor: int) -> Reading:
    """Match an IPv6 address. Requires at least three groups to exclude code such as `a[1::2]`."""
    match_start = _scan_left(text, start, _ALNUM, floor)
    if start - match_start > 4 or text[match_start:start].strip(string.hexdigits):
        return match_start, end, False
    match_end = _scan_right(text, end, _ALNUM + ":")
    address = text[match_start:match_end]
    if not address.endswith("::"):
        address = address.removesuffix(":")
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return match_start, match_end, False
    return (
        match_start,
        match_start + len(address),
        len(address.replace(":", " ").split()) >= 3,
    )


def _match_personal_url(text: str, start: int, end: int, floor: int) -> Reading:
    end = _scan_left(text, _scan_right(text, end, _URL_CHARS), ".,;:!?", end)
    url = text[start:end].lower()
    return start, end, any(marker in url for marker in _PERSONAL_URL_MARKERS)


def _match_street_address(text: str, start: int, end: int, floor: int) -> Reading:
    """Match a house number and one to three capitalised words before a street suffix."""
    for num_name_words in range(4):
        word_start = _scan_left(text, start, _ALNUM, floor)
        word = text[word_start:start]
        if num_name_words and word.isdigit() and len(word) <= 5:
            return word_start, end, not _has_char_at(text, end, _ALNUM)
        if not word.istitle() or not _has_char_at(text, word_start - 1, " "):
            break
        start = word_start - 1
    return None


def _match_handle(text: str, start: int, end: int, floor: int) -> Reading:
    match_end = _scan_right(text, end, _ALNUM + "_")
    starts_token = start == 0 or text[start - 1].isspace()
    is_valid_name = 3 <= match_end - end <= 30 and text[end].isalpha()
    return (
        start,
        match_end,
        starts_token and is_valid_name and not _has_char_at(text, match_end, "(@"),
    )


def _match_iban(text: str, start: int, end: int, floor: int) -> Reading:
    """Match the shortest run of groups after the anchor that passes the ISO 13616 checksum."""
    match_start = _scan_right(text, end, " :")
    lookahead = text[match_start : match_start + 44]
    for num_groups in range(1, 10):
        length, _ = _scan_groups(
            lookahead, 0, string.ascii_uppercase + _DIGITS, " ", num_groups
        )
        iban = lookahead[:length].replace(" ", "")
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return match_start, match_start + length, True
    return None


def _match_account_number(text: str, start: int, end: int, floor: int) -> Reading:
    match_start = _scan_right(text, end, " :#.")
    match_end, _ = _scan_groups(text, match_start, _DIGITS, " -")
    if match_end == match_start or _has_char_at(text, start - 1, _ALNUM):
        return None
    return (
        match_start,
        match_end,
        6 <= len(_extract_digits(text[match_start:match_end])) <= 20,
    )


def _match_ssn(text: str, start: int, end: int, floor: int) -> Reading:
    """Match an SSN, rejecting all-zero parts and the unassigned area numbers 666 and 900-999."""
    if not (number := _match_number_format(text, start, _SSN_FORMATS)):
        return None
    parts = [int(part) for part in number.split("-")]
    return start, start + len(number), all(parts) and parts[0] != 666 and parts[0] < 900


def _match_secret_assignment(text: str, start: int, end: int, floor: int) -> Reading:
    """Match a value after `=` or `:` that is not purely alphabetic."""
    operator_pos = _scan_right(text, end, " \"'")
    if not _has_char_at(text, operator_pos, "=:"):
        return None
    match_start = _scan_right(text, operator_pos + 1, " \"'")
    match_end = _scan_left(
        text,
        _scan_right(text, match_start, _ALNUM + "-_+/=.!@#$%^&*"),
        ".!",
        match_start,
    )
    return (
        match_start,
        match_end,
        match_end - match_start >= 6 and not text[match_start:match_end].isalpha(),
    )


def _match_prefixed_key(text: str, start: int, end: int, floor: int) -> Reading:
    match_end = _scan_right(text, end, _ALNUM + "-_")
    return (
        start,
        match_end,
        match_end - end >= 16 and not _has_char_at(text, start - 1, _ALNUM),
    )


def _match_private_key(text: str, start: int, end: int, floor: int) -> Reading:
    """Match the base64 body between the header and footer of a PEM block."""
    match_start = _scan_right(text, end, string.whitespace)
    footer_start = _scan_right(text, match_start, _ALNUM + "+/=\\" + string.whitespace)
    match_end = _scan_left(text, footer_start, string.whitespace, match_start)
    return (
        (match_start, match_end, match_end - match_start >= 32)
        if text.startswith("-----END", footer_start)
        else None
    )


def _expand_case_variants(*words: str) -> list[str]:
    cases = (str.lower, str.capitalize, str.title, str.upper)
    return [case(word) for word in words for case in cases]


# Each rule is (PII kind, parser, anchors that trigger the parser).
_RULES = (
    ("email", _match_email, ["@"]),
    ("ip", _match_ipv4, list(_DIGITS)),
    ("card", _match_card, list(_DIGITS)),
    ("phone", _match_international_phone, [f"+{digit}" for digit in _DIGITS]),
    ("domestic_phone", _match_domestic_phone, [*_DIGITS, "("]),
    ("ipv6", _match_ipv6, [":"]),
    (
        "url",
        _match_personal_url,
        _expand_case_variants("http://", "https://", "ftp://", "ssh://", "mailto:"),
    ),
    (
        "street",
        _match_street_address,
        [" Street", " Avenue", " Road", " Lane", " Drive", " Boulevard"],
    ),
    ("account", _match_handle, ["@"]),
    ("account", _match_iban, _expand_case_variants("iban")),
    (
        "account",
        _match_account_number,
        _expand_case_variants("account", "account no", "account number", "acct", "ssn"),
    ),
    ("account", _match_ssn, list(_DIGITS)),
    (
        "secret",
        _match_secret_assignment,
        _expand_case_variants("password", "passwd", "secret", "token", "api_key"),
    ),
    ("secret", _match_prefixed_key, ["AKIA", "ghp_", "xoxb-", "sk_live_"]),
    ("secret", _match_private_key, ["PRIVATE KEY-----"]),
)
KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _RULES))
