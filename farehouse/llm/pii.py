"""Replace PII with keyed, format-preserving pseudonyms.

A value is replaced only if it passes validation for its PII kind, and its pseudonym is also valid.
Pseudonyms depend only on the key and the value, so they are consistent across documents and runs
without a lookup table or a shuffle, and distinct values never collide.
"""

import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from farehouse.llm.frames import unique_column_name
from farehouse.llm.pii_formats import FORMATS, Cipher
from farehouse.llm.workers import map_texts

KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))

Span = tuple[str, int, int]

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})
_RESULT_TYPE = pa.struct({"text": pa.binary(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = KINDS,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Replace the PII in each row's text with pseudonyms and add a ``pii_spans`` column.

    Supported kinds are email addresses, IBANs, payment cards, US Social Security numbers, phone
    numbers, IPv4 addresses and dates. Each span has a pseudonym's ``kind``, ``start`` (0-based) and
    ``length``, in code points of the output text. All other text is preserved byte for byte.

    Null texts stay null, and null or empty texts have no spans. Rows are processed independently,
    so duplicate rows produce identical results. Texts are never truncated. Other columns pass
    through, except that an existing ``pii_spans`` is overwritten. Empty input returns no rows.
    """
    pseudonymizer = Pseudonymizer(key, kinds)

    def replace_pii(text: bytes) -> tuple[bytes | None, list[Span]]:
        new_text, spans = pseudonymizer.rewrite(text.decode(errors="surrogateescape"))
        return new_text.encode(errors="surrogateescape") if spans else None, spans

    # Every supported kind contains a digit or "@", so avoid serializing other texts to Python.
    text = col(text_col)
    result_col = unique_column_name(docs, "rewritten")
    result = map_texts(
        docs.sparkSession, when(text.rlike("[0-9@]"), text), replace_pii, _RESULT_TYPE
    )
    output_columns = {
        text_col: coalesce(col(result_col)["text"].cast("string"), text),
        "pii_spans": col(result_col)["spans"],
    }
    return (
        docs.withColumn(result_col, result).withColumns(output_columns).drop(result_col)
    )


class Pseudonymizer:
    """Pseudonymize individual texts. Overlapping valid matches are resolved in ``FORMATS`` order."""

    # No match extends more than this many characters from a digit or "@".
    _REACH = 256
    _NEIGHBOURHOOD = re.compile(rf"[0-9@](?:[^0-9@]{{0,{2 * _REACH}}}+[0-9@])*+")

    def __init__(self, key: bytes, kinds: Collection[str] = KINDS):
        if not key:
            raise ValueError("the key must not be empty")
        if unknown := set(kinds) - set(KINDS):
            raise ValueError(f"unknown kinds of personal data: {sorted(unknown)}")
        self._cipher = Cipher(key)
        self._formats = [fmt for fmt in FORMATS if fmt.kind in kinds]

    def rewrite(self, text: str) -> tuple[str, list[Span]]:
        """Return the pseudonymized text and a (kind, start, length) span for each pseudonym."""
        parts, spans, cursor, length_delta = [], [], 0, 0
        for region in self._NEIGHBOURHOOD.finditer(text):
            bounds = (
                max(region.start() - self._REACH, cursor),
                region.end() + self._REACH,
            )
            for start, end, kind, pseudonym in self._values(text, *bounds):
                parts += [text[cursor:start], pseudonym]
                spans.append((kind, start + length_delta, len(pseudonym)))
                cursor = end
                length_delta = length_delta + len(pseudonym) - (end - start)
        return "".join([*parts, text[cursor:]]), spans

    def _values(
        self, text: str, start_pos: int, end_pos: int
    ) -> list[tuple[int, int, str, str]]:
        """Return sorted (start, end, kind, pseudonym) tuples for the valid matches in a range."""
        matches = []
        unmatched_ranges = [(start_pos, end_pos)]
        for kind, pattern, replace in self._formats:
            search_ranges = unmatched_ranges
            unmatched_ranges = []
            for start, end in search_ranges:
                position = start
                while match := pattern.search(text, position, end):
                    position = match.start() + 1
                    if pseudonym := replace(self._cipher, match):
                        matches.append((*match.span(), kind, pseudonym))
                        unmatched_ranges.append((start, match.start()))
                        start = position = match.end()
                unmatched_ranges.append((start, end))
        return sorted(matches)
