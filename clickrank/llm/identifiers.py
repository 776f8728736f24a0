"""Detect personal identifiers (PII) in a text by format, and extract candidates with context."""

import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Every identifier and candidate contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

# Shorter candidates, such as 12, are too common to have the same meaning in every context.
MIN_DISTINCTIVE_LENGTH = 6

# Possessive quantifiers and lookbehinds keep every scan linear in the length of the text.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE_RE = re.compile(
    r"(?<![\w@.+%/-])"
    r"(?:\(?\+?[0-9](?:[ ().-]{0,2}[0-9]){5,30}+(?![\w@])|[\w.+%/-]*?[0-9@][\w@.+%/-]*+)"
)
_WORD_RE = re.compile(r"\w{1,40}")
_SLOT, _EDGE = "<id>", "<edge>"


class Span(NamedTuple):
    """A half-open code point range ``[start, end)``. ``kind`` is None for a candidate."""

    kind: str | None
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in :data:`KINDS` order, with other kinds last."""
    rank = {kind: index for index, kind in enumerate(KINDS)}
    return sorted(
        spans, key=lambda span: (span.start, rank.get(span.kind, len(KINDS)), span.end)
    )


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    IP addresses need octets up to 255, card numbers 14 to 19 digits and a valid Luhn checksum, and
    phone numbers a plus sign and 10 to 15 digits. Spans of different kinds may overlap.
    """
    detectors = (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    )
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return sort_spans([*_find_emails(text), *numeric_spans])


def contexts(
    text: str, known: Sequence[Span] = (), least_length: int = MIN_DISTINCTIVE_LENGTH
) -> Iterator[tuple[Span, str, int]]:
    """Yield ``(span, pattern, miss count)`` for each context of every identifier and candidate.

    ``known`` lists identifiers in addition to those detected by format. A candidate is a token
    containing a digit or ``@``, or a sequence of digit groups, at least ``least_length`` long. The
    three context patterns are the previous word, the previous two words and the next two words. A
    miss is an occurrence of the pattern's words in this text next to an ordinary word instead.
    """
    mentions = _find_mentions(
        text, sort_spans([*find_identifiers(text), *known]), least_length
    )
    tokens, slot_indices, cursor = [_EDGE, _EDGE], [], 0
    for span in mentions:
        tokens += _WORD_RE.findall(text[cursor : span.start].lower())
        slot_indices.append(len(tokens))
        tokens.append(_SLOT)
        cursor = span.end
    tokens += [
        *_WORD_RE.findall(text[cursor:].lower() if mentions else ""),
        _EDGE,
        _EDGE,
    ]
    ngram_counts = Counter(pairwise(tokens))
    ngram_counts.update(zip(tokens))
    for start_offset, end_offset in ((-1, 0), (-2, 0), (1, 3)):
        context_words = [
            tuple(tokens[i + start_offset : i + end_offset]) for i in slot_indices
        ]
        hit_counts = Counter(context_words)
        for span, words in zip(mentions, context_words):
            if not {*words} <= {_EDGE, _SLOT}:
                pattern = " ".join(
                    (*words, _SLOT) if start_offset < 0 else (_SLOT, *words)
                )
                yield span, pattern, ngram_counts[words] - hit_counts[words]


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each of the sorted spans with a tag such as ``[EMAIL]``, merging overlaps."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def is_on_word_boundaries(text: str, start: int, end: int) -> bool:
    """Return True if neither end of the span splits a run of alphanumeric characters."""
    inner_offsets = (offset for offset in (start, end) if 0 < offset < len(text))
    return not any(text[offset - 1 : offset + 1].isalnum() for offset in inner_offsets)


def _find_mentions(text: str, identifiers: list[Span], least_length: int) -> list[Span]:
    """Return the non-overlapping identifiers and the candidates between them."""
    mentions, cursor = [], 0
    for span in identifiers:
        if span.start >= cursor:
            mentions += [*_candidates(text, cursor, span.start, least_length), span]
        cursor = max(cursor, span.end)
    return [*mentions, *_candidates(text, cursor, len(text), least_length)]


def _candidates(text: str, start: int, end: int, least_length: int) -> Iterator[Span]:
    for match in _CANDIDATE_RE.finditer(text, start, end):
        if (length := len(match[0].rstrip(".+%/-"))) >= least_length:
            yield Span(None, match.start(), match.start() + length)


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for match in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield Span("email", start, match.end())
            min_start = match.end()
        else:
            min_start = match.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
