"""Regex-based detection of personal data (PII) and candidate identifiers in text.

A mention is a struct of ``start`` and ``end`` offsets in code points and in UTF-8 bytes, ``kind``,
``value``, and the context ``before`` and ``after`` it. Mentions sort by start and then by kind.

Values assigned to a credential key, or listed as known PII, may have any length and format.
Any other string is a candidate only if it looks like an identifier: it has 7 or more characters,
contains a digit or an @, and is not a date, year range, decimal or version number.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.llm.expressions import count_below, find_all, let, prefix_scan, total

_CONTEXT_CHARS = 48


def _extract_digits(value: Column) -> Column:
    return find_all(value, "[0-9]")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(F.transform(F.reverse(_extract_digits(value)), luhn_term))
    return F.size(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(10, 15)


class _MentionFormat(NamedTuple):
    """A regex and its validator. ``clue`` is a much cheaper prefilter run before ``pattern``."""

    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Lookbehinds prevent matches from starting mid-run, and possessive quantifiers prevent backtracking.
# The results equal those of the plain patterns, without quadratic time or a deep stack on long runs.
_BASE_FORMATS = {
    "email": _MentionFormat(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _MentionFormat(
        "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    "card": _MentionFormat("[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": _MentionFormat(r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
BASE_KINDS = tuple(_BASE_FORMATS)

# Dates, year ranges, decimals and version numbers would otherwise be false positives.
_NON_IDENTIFIER_NUMBER_PATTERN = (
    r"^(?:\d{4}[-/.]\d\d?[-/.]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{2,4}|[12]\d{3}[-/ ][12]\d{3}"
    r"|\d+\.\d+|v?\d+\.\d\d?\.\d\d?)$"
)
# A word containing a digit or an @, plus any digit groups that follow.
_IDENTIFIER_FORMAT = _MentionFormat(
    "[0-9@]",
    r"(?<![\p{L}\w@.+/-])(?=[A-Za-z_.+/(-]{0,64}+[0-9@])(?:\(\d{2,4}\)\x20?|\+)?"
    r"\w++(?:[@.+/-]\w++|(?<=\d)\x20\d++)*+",
    lambda value: (F.length(value) >= 7)
    & value.rlike("[0-9@]")
    & ~value.rlike(_NON_IDENTIFIER_NUMBER_PATTERN),
)

_CREDENTIAL_KEY_PATTERN = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)"
_ASSIGNMENT_PATTERN = (
    rf"""(?=["'\s=:])(?<={_CREDENTIAL_KEY_PATTERN})["']?\s*+[=:][=>]?+\s*+"""
)
_QUOTED_VALUE_PATTERN = "|".join(
    rf"{quote}(?:\\.|[^{quote}\\\n])++(?={quote})" for quote in "\"'"
)
# An unquoted value ends at whitespace (except between digit groups) or at the next field, as in
# "&user=". Trailing punctuation is treated as part of the sentence, not the value.
_CLOSING_PUNCTUATION = r""".,;:)\]}"'"""
_UNQUOTED_VALUE_PATTERN = (
    rf"""(?:(?!{_ASSIGNMENT_PATTERN}|[&;,]["']?\w++["']?[=:])[{_CLOSING_PUNCTUATION}]*+[^\s{_CLOSING_PUNCTUATION}]"""
    r"|(?<=\d)\)?\x20(?=\d))++"
)
_SECRET_FORMAT = _MentionFormat(
    "[=:]",
    rf"""{_ASSIGNMENT_PATTERN}(?:{_QUOTED_VALUE_PATTERN}|(?!""[^"]|''[^'])["']?{_UNQUOTED_VALUE_PATTERN})""",
    lambda value: F.lit(True),
)

# A token is a word or any other non-space character. In unspaced scripts, each character is a token.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
_TOKEN_FORMAT = _MentionFormat(
    r"\S",
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]++|\S",
    lambda value: F.lit(True),
)


def find_base_mentions(text: Column) -> Column:
    """Find emails, IP addresses, cards and phones: each kind's leftmost matches that are valid."""
    mentions_by_kind = (
        _find_format_mentions(text, kind, fmt) for kind, fmt in _BASE_FORMATS.items()
    )
    return F.sort_array(F.concat(*mentions_by_kind))


def find_high_confidence_mentions(text: Column) -> Column:
    """Find the base mentions, plus a ``secret`` for each credential value they do not cover."""

    def strip_assignment(mention: Column) -> Column:
        prefix = F.regexp_extract(
            mention["value"], r"""^["']?\s*[=:][=>]?\s*["']?""", 0
        )
        return (
            mention.withField("start", mention["start"] + F.length(prefix))
            .withField("byte_start", mention["byte_start"] + F.octet_length(prefix))
            .withField("kind", F.lit("secret"))
            .withField("value", F.substr(mention["value"], F.length(prefix) + 1))
        )

    def add_secrets(base_mentions: Column) -> Column:
        secrets = F.transform(
            _find_format_mentions(text, None, _SECRET_FORMAT), strip_assignment
        )
        return F.sort_array(
            F.concat(
                base_mentions,
                _filter_uncovered_mentions(secrets, base_mentions, wholly=False),
            )
        )

    return let(find_base_mentions(text), add_secrets)


def find_identifier_mentions(text: Column, seed_mentions: Column) -> Column:
    """Find identifier-like strings outside the sorted ``seed_mentions``. Their kind is null."""
    return _filter_uncovered_mentions(
        _find_format_mentions(text, None, _IDENTIFIER_FORMAT),
        seed_mentions,
        wholly=True,
    )


def token_count(value: Column) -> Column:
    return F.regexp_count(value, F.lit(_TOKEN_FORMAT.pattern))


def token_ngrams(text: Column, length: Column) -> Column:
    """Return the offsets (``place``) and hash (``digest``) of each n-gram of ``length`` tokens."""

    def build_ngrams(text_bytes: Column, tokens: Column) -> Column:
        def build_ngram(last_token: Column, i: Column) -> Column:
            span = F.struct(
                *(tokens[i][field].alias(field) for field in ("start", "byte_start")),
                *(last_token[field].alias(field) for field in ("end", "byte_end")),
            )
            value = _decode_byte_range(
                text_bytes, tokens[i]["byte_start"], last_token["byte_end"]
            )
            return F.struct(span.alias("place"), F.xxhash64(value).alias("digest"))

        return F.transform(F.slice(tokens, length, F.size(tokens)), build_ngram)

    matches = _find_format_mentions(text, None, _TOKEN_FORMAT)
    return let(
        text.cast("binary"),
        lambda text_bytes: let(
            matches, lambda tokens: build_ngrams(text_bytes, tokens)
        ),
    )


def mentions_at(text: Column, spans: Column, seed_mentions: Column) -> Column:
    """Build mentions of null kind for the ``spans`` not covered by the sorted ``seed_mentions``."""

    def build_mention(text_bytes: Column, span: Column) -> Column:
        start = span["byte_start"]
        end = span["byte_end"]
        max_context_bytes = 4 * _CONTEXT_CHARS
        before = _decode_byte_range(
            text_bytes, F.greatest(start - max_context_bytes, F.lit(0)), start
        )
        return F.struct(
            span["start"].alias("start"),
            F.lit(len(BASE_KINDS)).alias("precedence"),
            *(span[field].alias(field) for field in ("end", "byte_start", "byte_end")),
            F.lit(None).cast("string").alias("kind"),
            _decode_byte_range(text_bytes, start, end).alias("value"),
            F.right(before, F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(
                _decode_byte_range(text_bytes, end, end + max_context_bytes),
                F.lit(_CONTEXT_CHARS),
            ).alias("after"),
        )

    uncovered = _filter_uncovered_mentions(spans, seed_mentions, wholly=False)
    return let(
        text.cast("binary"),
        lambda text_bytes: F.transform(
            uncovered, lambda span: build_mention(text_bytes, span)
        ),
    )


def _decode_byte_range(text_bytes: Column, start: Column, end: Column) -> Column:
    return F.make_valid_utf8(
        F.substring(text_bytes, start + 1, end - start).cast("string")
    )


def _filter_uncovered_mentions(
    mentions: Column, existing: Column, wholly: bool
) -> Column:
    """Drop mentions inside any of the sorted ``existing``; if ``wholly``, partial overlaps too."""

    def filter_mentions(starts: Column, max_ends: Column) -> Column:
        def is_uncovered(mention: Column) -> Column:
            if wholly:
                return max_ends[count_below(starts, mention["end"])] <= mention["start"]
            return max_ends[count_below(starts, mention["start"] + 1)] < mention["end"]

        return F.filter(mentions, is_uncovered)

    running_max = F.array_prepend(prefix_scan(existing["end"], F.greatest), 0)
    return let(
        existing["start"],
        lambda starts: let(
            running_max, lambda max_ends: filter_mentions(starts, max_ends)
        ),
    )


def _find_format_mentions(
    text: Column, kind: str | None, fmt: _MentionFormat
) -> Column:
    """Find a format's valid matches. Offsets are prefix sums of the match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def offset_deltas(value: Column, i: Column) -> Column:
            return F.array(
                *(
                    length_fn(gaps[i]) + length_fn(value)
                    for length_fn in (F.length, F.octet_length)
                )
            )

        def build_mention(end: Column, i: Column) -> Column:
            return F.struct(
                (end[0] - F.length(matches[i])).alias("start"),
                F.lit((*BASE_KINDS, None).index(kind)).alias("precedence"),
                end[0].alias("end"),
                (end[1] - F.octet_length(matches[i])).alias("byte_start"),
                end[1].alias("byte_end"),
                F.lit(kind).cast("string").alias("kind"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        ends = prefix_scan(
            F.transform(matches, offset_deltas),
            lambda a, b: F.array(a[0] + b[0], a[1] + b[1]),
        )
        return F.filter(
            F.transform(ends, build_mention),
            lambda mention: fmt.is_valid(mention["value"]),
        )

    def to_mentions(matches: Column) -> Column:
        mentions = let(
            F.split(text, fmt.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, mentions).otherwise(F.array())

    return let(F.when(text.rlike(fmt.clue), find_all(text, fmt.pattern)), to_mentions)
