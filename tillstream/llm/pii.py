"""Detect and mask personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass finds all anchors (at signs, URL schemes, digit pairs and keywords),
regardless of the number of PII kinds. Parsers run only at those anchors. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
from pyspark.sql import DataFrame

from tillstream.llm.pii_parsers import PARSERS
from tillstream.llm.tasks import map_texts

BASE_KINDS = tuple(parser.kind for parser in PARSERS if parser.base)

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"
)

Span = tuple[str, int, int, bool]


def find_personal_data(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and detected PII ``spans`` for each row. Null or empty text has no spans.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``base``
    flag for base kinds. Spans are sorted by start offset, then by ``PARSERS`` order. Matches of the
    same kind are leftmost and non-overlapping; substrings of a match that fails validation are not
    retried. Texts are scanned in full. Duplicate rows and rows with null IDs are scanned like any
    other, and empty input produces empty output.
    """
    scanner = PiiScanner()
    return map_texts(
        docs,
        lambda texts: [[scanner.spans(text) for text in texts]],
        _SPANS_SCHEMA,
        keep,
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``. Overlapping spans are merged."""
    scanner = PiiScanner()
    masked = map_texts(
        docs,
        lambda texts: [[scanner.masked(text) for text in texts]],
        "text string",
        docs.columns,
    )
    return masked.to(docs.schema.toNullable())


class PiiScanner:
    """Scans text for PII with an Aho-Corasick automaton that maps each anchor to its parsers."""

    def __init__(self):
        parser_ids_by_anchor = defaultdict(list)
        for parser_id, parser in enumerate(PARSERS):
            for anchor in parser.anchors:
                parser_ids_by_anchor[anchor].append(parser_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, parser_ids in parser_ids_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), parser_ids))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        min_starts, matches = [0] * len(PARSERS), []
        for last_idx, (anchor_length, parser_ids) in self._anchors.iter(text):
            start = last_idx + 1 - anchor_length
            for parser_id in parser_ids:
                parser = PARSERS[parser_id]
                min_start = min_starts[parser_id]
                if start >= min_start and (
                    bounds := parser.expand(text, start, last_idx + 1, min_start)
                ):
                    min_starts[parser_id] = bounds[1]
                    if parser.is_valid(text[slice(*bounds)]):
                        matches.append((bounds[0], parser_id, bounds[1]))
        return [
            (PARSERS[parser_id].kind, start, end, PARSERS[parser_id].base)
            for start, parser_id, end in sorted(matches)
        ]

    def masked(self, text: str) -> str:
        parts, offset = [], 0
        for kind, start, end, _ in self.spans(text):
            if start >= offset:
                parts += [text[offset:start], f"<{kind.upper()}>"]
            offset = max(offset, end)
        return "".join([*parts, text[offset:]])
