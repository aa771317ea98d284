"""Result type and redaction helpers shared by the secret and personal data scanners."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from sluiceway.llm.arrays import rebatch_by_size
from sluiceway.llm.frames import select_texts

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """A scanner finding, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def scan_texts(
    docs: DataFrame, scanner: Callable[[pa.Array], list[list[Span]]], redact: bool
) -> DataFrame:
    """Return ``doc_id``, the ``spans`` found by ``scanner`` and, optionally, ``redacted`` text."""

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            spans = scanner(batch["text"])
            columns = {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            if redact:
                columns["redacted"] = pa.array(
                    map(redacted, batch["text"].to_pylist(), spans)
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
    return select_texts(docs).mapInArrow(
        scan_batches, schema + (", redacted string" if redact else "")
    )


def redacted(text: str, spans: list[Span]) -> str:
    """Replace each span with ``[kind]``. Overlapping spans are merged and use the first kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
