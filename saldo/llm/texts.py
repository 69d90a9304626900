"""Running one function over every whole text of a table, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from saldo.llm.words import SLICE_BYTES, slices, text_buffer


def map_texts(docs: DataFrame, make: Callable[[], Callable[[pa.Array], list]], schema: str, most_bytes: int = SLICE_BYTES, most_texts: int = 1 << 20, keep_text: bool = False) -> DataFrame:
    """docs without `text` (unless kept), plus the columns in `schema` computed from each text.

    `make` runs once per task and returns the function that turns an Arrow array of texts
    (nulls kept) into one Arrow array or numpy array per new column. Rows never move. `text`
    may also be a struct that begins with the text and holds what goes with it.
    """
    kept = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    added = T._parse_datatype_string(schema).fields
    out = to_arrow_schema(T.StructType([*kept, *added]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            rest = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            whole = texts.field(0) if pa.types.is_struct(texts.type) else texts
            for first, last in slices(text_buffer(whole)[1], most_bytes, most_texts):
                found = compute(texts.slice(first, last - first))
                columns = [c.slice(first, last - first) for c in rest]
                columns += [pa.array(c, type=out.field(len(kept) + i).type) if not isinstance(c, pa.Array) else c.cast(out.field(len(kept) + i).type) for i, c in enumerate(found)]
                yield pa.RecordBatch.from_arrays(columns, schema=out)

    return docs.mapInArrow(run, T.StructType([*kept, *added]))


def by_position(docs: DataFrame) -> DataFrame:
    """docs with all columns but `text` named by position, so that none clashes with a new one."""
    return docs.toDF(*["text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)])


def held_out(doc_id: str, folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold kept from training: crc32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
