"""Count document tokens and attribute them to fields or sections by character offset.

Tokens can cross section boundaries, so encoding sections separately would count tokens the model never
sees. Instead, each document is encoded once and its token spans are joined to its section spans.
Both are in the same row, so the interval join is a binary search and needs no shuffle.
"""

from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.llm import tokenizer
from sheetmill.llm.batches import (
    to_list_array,
    map_slices,
    counts_to_offsets,
    parent_indices,
)
from sheetmill.llm.columns import match_spans, named_struct, text_or_empty
from sheetmill.operators.relational import alias_columns

BoundaryRule = Literal["first", "middle", "last"]

# Offset of the anchor character that determines which section a token is assigned to.
_ANCHOR_OFFSET_BY_RULE = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: starts + (ends - starts - 1) // 2,
    "last": lambda starts, ends: ends - 1,
}

_SECTION_COUNT_FIELDS = {
    "name": "string",
    "start": "long",
    "end": "long",
    "n_tokens": "long",
    "n_crossing": "long",
}


def line_sections(text: Column) -> Column:
    """Return one section named 'line' per line, including trailing newlines. The sections cover the entire text."""
    return F.transform(
        match_spans(text, r"[^\n]+\n*|\n+"),
        lambda span: span.withField("name", F.lit("line")),
    )


def concat_fields(separator: str, /, **fields: Column) -> tuple[Column, Column]:
    """Return the concatenated fields (nulls as empty strings) and one section per field, excluding separators."""
    values = {name: F.coalesce(value, F.lit("")) for name, value in fields.items()}
    sections, start = [], F.lit(0)
    for name, value in values.items():
        sections.append(
            named_struct(name=F.lit(name), start=start, end=start + F.length(value))
        )
        start = start + F.length(value) + len(separator)
    return F.concat_ws(separator, *values.values()), F.array(*sections)


def count_tokens(
    docs: DataFrame,
    sections: Column,
    *,
    rule: BoundaryRule = "last",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count tokens per document and section, returning ``doc_id``, ``n_tokens`` and ``sections`` for each row.

    ``sections`` is an array of structs with ``name``, ``start`` and ``end`` (0-based code points, end exclusive).
    Each output section adds ``n_tokens``, the number of tokens assigned to it, and ``n_crossing``, the number
    that lie only partially inside it. A token is assigned to the section containing its first, middle or last
    character, depending on ``rule``; the default suits tokens with a leading space. If the sections cover a
    text without overlapping, their counts sum to the document's ``n_tokens``.

    Sections may overlap or leave gaps, and are clipped to the text. A null or reversed span is treated as empty,
    as is a null array. Null or empty text has zero tokens. Duplicate rows and rows with a null ID are counted
    normally. Other columns are ignored, and empty input produces empty output.
    """
    get_anchor_offsets = _ANCHOR_OFFSET_BY_RULE[rule]
    encoder = tokenizer.load_encoder(docs.sparkSession, tokenizer_file)

    def count_section_tokens(batch: pa.RecordBatch) -> list:
        token_starts, token_ends, n_tokens = encoder.spans(batch["text"])
        flat_sections = batch["sections"].flatten()
        n_sections = pc.list_value_length(batch["sections"]).fill_null(0).to_numpy()
        text_lengths = pc.utf8_length(batch["text"]).to_numpy()
        doc_indices = parent_indices(n_sections)
        section_starts, section_ends = _clipped_spans(
            flat_sections, text_lengths[doc_indices]
        )
        doc_offsets = counts_to_offsets(text_lengths)[doc_indices]
        low, high = (
            (doc_offsets + bound).astype(token_starts.dtype)
            for bound in (section_starts, section_ends)
        )

        anchors = get_anchor_offsets(token_starts, token_ends)
        n_assigned = np.searchsorted(anchors, high) - np.searchsorted(anchors, low)
        n_overlapping = np.where(
            low < high,
            np.searchsorted(token_starts, high)
            - np.searchsorted(token_ends, low, "right"),
            0,
        )
        n_contained = np.maximum(
            np.searchsorted(token_ends, high, "right")
            - np.searchsorted(token_starts, low),
            0,
        )
        fields = [
            pc.struct_field(flat_sections, "name"),
            section_starts,
            section_ends,
            n_assigned,
            n_overlapping - n_contained,
        ]
        return [
            batch["doc_id"],
            n_tokens,
            to_list_array(
                pa.StructArray.from_arrays(fields, list(_SECTION_COUNT_FIELDS)),
                n_sections,
            ),
        ]

    input_df = docs.select(
        *alias_columns(
            doc_id=F.col("doc_id").cast("long"), text=text_or_empty(), sections=sections
        )
    )
    section_schema = ", ".join(
        f"{name}: {dtype}" for name, dtype in _SECTION_COUNT_FIELDS.items()
    )
    schema = f"doc_id long, n_tokens long, sections array<struct<{section_schema}>>"
    return map_slices(input_df, count_section_tokens, schema, tokenizer.BYTES_PER_SLICE)


def _clipped_spans(
    sections: pa.StructArray, text_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    start, end = (pc.struct_field(sections, field) for field in ("start", "end"))
    clipped_start = np.clip(start.fill_null(0).to_numpy(), 0, text_lengths)
    return clipped_start, np.clip(
        pc.if_else(start.is_valid(), end, 0).fill_null(0).to_numpy(),
        clipped_start,
        text_lengths,
    )
