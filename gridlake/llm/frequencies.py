"""Document frequencies of hashed terms over a whole corpus, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridlake.llm.joins import tidy

CELL_BITS = 20


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def document_frequencies(texts: DataFrame, terms: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """In how many documents the terms of each cell stand, summed by cell (2**CELL_BITS cells, 4 MB).

    ``texts`` has one text column and ``terms`` gives the distinct term hashes
    of all texts of a batch. Terms that share a cell share its count, so the
    result never grows with the corpus. Every document counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            total += np.bincount(cells(terms(batch.column(0))), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["cell", "n"])

    sums = texts.mapInArrow(tidy(count), "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << CELL_BITS, np.int64)
    out[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return out
