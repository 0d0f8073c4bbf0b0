"""PII detection and redaction using strict rules, plus a trained model for what they miss.

The rules cover email addresses, IPv4 addresses, card numbers and international phone numbers. The
model, a semi-Markov CRF, scans every text in full and detects other formats of those types, as
well as names, addresses, dates of birth, national ids and secrets.
"""

import re
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from evenkeel.llm.pii_examples import CONTEXT_CUES, generate_synthetic_examples
from evenkeel.llm.segments import SemiMarkovCRF, Span, fit_segment_crf
from evenkeel.llm.tasks import make_text_udf
from evenkeel.llm.training import bounded_sample, sample_excerpt

PII_KINDS = tuple(CONTEXT_CUES)
RULE_KINDS = PII_KINDS[:4]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
_DIGIT_OR_AT_PATTERN = re.compile(r"[0-9@]")

# Sized to fit the CPU cache, since each slice is scanned many times.
_SLICE_BYTES = 1 << 16
_SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, kind: string, by_rule: boolean>>"
)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backwards from each ``@`` to guarantee linear time."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0").rjust(3, "0") for octet in match.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any invalid ones."""
    spans = [(*span, "email") for span in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_spans(
    model: SemiMarkovCRF, texts: Sequence[str]
) -> list[list[tuple[int, int, str, bool]]]:
    """Return, per text, all rule spans plus the model spans not contained in another span."""
    kinds = list(dict.fromkeys([*RULE_KINDS, *model.kinds]))
    results = []
    for text, model_spans in zip(texts, model.decode(texts)):
        rule_spans = find_rule_spans(text) if _DIGIT_OR_AT_PATTERN.search(text) else []
        spans = [
            *((*span, True) for span in rule_spans),
            *((*span, False) for span in model_spans),
        ]
        selected, max_end = [], 0
        for span in sorted(
            spans, key=lambda span: (span[0], -span[1], not span[3], span[2])
        ):
            if span[3] or span[1] > max_end:
                selected.append(span)
            max_end = max(max_end, span[1])
        results.append(
            sorted(selected, key=lambda span: (span[0], kinds.index(span[2]), span[1]))
        )
    return results


def train_detector(
    docs: DataFrame,
    num_examples: int = 10_000,
    num_sample_texts: int = 200,
    characters_per_text: int = 1500,
) -> SemiMarkovCRF:
    """Train a CRF on synthetic passages built from the words of a bounded corpus sample.

    To train on human-labelled passages, call ``fit_segment_crf`` instead.
    """
    excerpts_df = docs.select(
        "doc_id", sample_excerpt(characters_per_text).alias("text")
    )
    sample_rows = bounded_sample(excerpts_df, num_sample_texts, col("doc_id")).collect()
    texts = sorted({bytes(row.text).decode() for row in sample_rows})
    words = [
        word
        for text in texts
        if not _DIGIT_OR_AT_PATTERN.search(text)
        for word in text.split()
    ]
    filler_words = [word for word in words if len(word) < 24]
    return fit_segment_crf(
        generate_synthetic_examples(filler_words, num_examples), PII_KINDS
    )


def detect_pii(model: SemiMarkovCRF, text: str | Column = "text") -> Column:
    """Return the PII spans in a full text, sorted by start and kind. Null or empty text has none.

    Each span has ``start`` and an exclusive ``end`` in code points, its ``kind``, and a ``by_rule``
    flag for rule matches. Spans of different kinds may overlap. Results depend only on the row's
    text, so duplicate rows get the same spans, and empty input gives empty output.
    """

    def detect_batch(encoded_texts: list[bytes]) -> list[list[tuple]]:
        return find_spans(model, [encoded.decode() for encoded in encoded_texts])

    return make_text_udf(detect_batch, _SPANS_SCHEMA, _SLICE_BYTES)(text)


def redact(docs: DataFrame, model: SemiMarkovCRF) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, keeping nulls."""

    def redact_batch(encoded_texts: list[bytes]) -> list[str]:
        texts = [text.decode() for text in encoded_texts]
        redacted = []
        for text, spans in zip(texts, find_spans(model, texts)):
            parts, cursor = [], 0
            for start, end, kind, _ in spans:
                if start >= cursor:
                    parts += [text[cursor:start], f"[{kind.upper()}]"]
                cursor = max(cursor, end)
            redacted.append("".join([*parts, text[cursor:]]))
        return redacted

    redacted_text = make_text_udf(redact_batch, "string", _SLICE_BYTES)("text")
    return docs.withColumn("text", when(isnotnull("text"), redacted_text))
