"""Cutting words out of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .text_arrays import chunks, split_words


def cut_words(texts: pa.Array, numbers: pa.Array, is_word: np.ndarray) -> pa.Array:
    """Each text without the words of its numbers, and without what stands between two of them in a row.

    ``numbers`` holds ascending lists; where one is null or empty the text
    stays as it is.
    """
    out = texts.to_pylist()
    chosen = numbers.to_pylist()
    for chunk in chunks(texts):
        words = split_words(chunk, is_word)
        for i in range(len(chunk)):
            row = chunk.first_row + i
            if not chosen[row] or out[row] is None:
                continue
            at = np.array(chosen[row])
            begins = np.append(True, np.diff(at) > 1)
            stay, last = [], chunk.bounds[i]
            for a, b in zip(words.starts[words.first[i] + at[begins]], words.ends[words.first[i] + at[np.append(begins[1:], True)]]):
                stay.append(chunk.data[last:a].tobytes())
                last = b
            out[row] = b"".join([*stay, chunk.data[last:chunk.bounds[i + 1]].tobytes()]).decode()
    return pa.array(out, pa.string())


def without_words(text: Column, numbers: Column, is_word: np.ndarray) -> Column:
    """``cut_words`` on columns."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return cut_words(texts, numbers, is_word)

    # A filter on the result would otherwise cut every text once more, in a second Python process of each task.
    return cut.asNondeterministic()(text, numbers)
