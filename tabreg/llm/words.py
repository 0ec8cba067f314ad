"""Words of a text inside Arrow tasks: one definition of a word, and values cached per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from tabreg.functions.shipping import ship_by_value

ROWS_AT_ONCE = 256


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Small slices of the batches with their texts as UTF-8 bytes; a null text is empty.

    `bytes.split()` and `bytes.lower()` on them give the words `[^\\x20\\x09-\\x0D]+` and
    lower-case A-Z only.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            texts = part.column(part.schema.get_field_index(column)).cast(pa.binary())
            yield part, [text or b"" for text in texts.to_pylist()]


class WordTable(dict):
    """Word -> value, worked out once per word and forgotten when the table grows too large."""

    def __init__(self, value: Callable[[bytes], object], limit: int = 400_000):
        super().__init__()
        self.value = value
        self.limit = limit

    def __missing__(self, word: bytes):
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = self.value(word)
        return found

    def array(self, words: list[bytes], dtype) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype, len(words))


ship_by_value(__name__)
