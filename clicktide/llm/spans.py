"""Remove spans from text. A span is a pair of UTF-8 byte offsets, ``start`` (inclusive) and ``end`` (exclusive)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.llm.arrays import make_text_udf

SPANS_TYPE = "array<struct<start:int,end:int>>"

_REMOVAL_RESULT_TYPE = f"struct<text:string,n_removed_words:long,spans:{SPANS_TYPE}>"
_REMOVAL_RESULT_FIELDS = {
    "text": pa.string(),
    "n_removed_words": pa.int64(),
    "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
}


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals into sorted, disjoint intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def _cut(text: bytes, spans: list[dict]) -> tuple:
    starts, ends = [], []
    for start, end in sorted(tuple(span.values()) for span in spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    remaining_text = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    merged_spans = list(zip(starts, ends))
    return (
        remaining_text.decode(),
        sum(len(text[start:end].split()) for start, end in merged_spans),
        merged_spans,
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist())
    return pa.array(
        [_cut(text, row_spans) if text else (None, 0, []) for text, row_spans in rows],
        pa.struct(_REMOVAL_RESULT_FIELDS),
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans and return a struct of the remaining ``text``, ``n_removed_words`` and the merged ``spans``.

    Words are whitespace-delimited. Spans may overlap and need not be sorted. If ``spans`` is empty or null, the text
    is returned unchanged and never leaves the JVM.
    """
    result = make_text_udf(_remove_spans_batch, _REMOVAL_RESULT_TYPE)(
        F.when(F.size(spans) > 0, text), spans
    )
    return result.withField("text", F.coalesce(result["text"], text))
