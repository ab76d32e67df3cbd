"""Add columns that Python derives from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventide.llm.pieces import slices


def annotate(docs: DataFrame, added: str, derive: Callable[[pa.Array], list[pa.Array]], keep_text: bool) -> DataFrame:
    """``docs`` with the columns that ``added`` declares, made by ``derive`` from an array of texts.

    Columns of ``docs`` with these names are replaced.  Without ``keep_text``,
    ``text`` is left out of the result.
    """
    new = StructType.fromDDL(added)
    kept = docs.drop(*new.names, *([] if keep_text else ["text"]))
    names, schema = kept.columns, StructType(kept.schema.fields + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = [*(part.column(c) for c in names), *derive(part.column("text"))]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(*names, *([] if keep_text else ["text"])).mapInArrow(run, schema)
