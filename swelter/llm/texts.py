"""Vectorized byte conversion and tokenization of text batches for the numpy-based operators."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from swelter.llm.arrays import lengths_to_offsets, slice_by_size
from swelter.operators.python_tasks import Batches, register_pickle_by_value

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Text is processed in chunks of this size, so that task memory doesn't grow with the input.
CHUNK_BYTES = 1 << 20
# Shorter texts are counted as this size, which also caps the number of rows per chunk.
MIN_TEXT_BYTES = 256
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Lookup tables marking which byte values can be part of a word.
NOT_SPACE = np.array([not bytes([code]).isspace() for code in range(256)])
LETTERS = np.array([code > 127 or bytes([code]).isalpha() for code in range(256)])
LETTERS_AND_DIGITS = np.array(
    [code > 127 or bytes([code]).isalnum() for code in range(256)]
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    _, offsets, data = (texts := texts.cast(pa.large_binary()).fill_null(b"")).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def bytes_to_strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a byte buffer into binary strings of the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> TokenizedTexts:
    """Tokenize each text into maximal runs of the bytes allowed by ``word_bytes``."""
    data, bounds = flatten_to_bytes(texts)
    in_word = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    words = bytes_to_strings(data[in_word], lengths).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), starts.searchsorted(bounds), starts
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    hashes = map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(strings))


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Case-fold, and replace non-ASCII characters other than letters, marks and digits with spaces.

    In scripts that are written without spaces, each character becomes a word.
    """
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )


def rebatch_by_bytes(batches: Batches, limit: int = CHUNK_BYTES) -> Batches:
    """Split and coalesce batches so each holds up to ``limit`` bytes of ``text``, or a single row."""
    buffered = None
    for batch in filter(len, batches):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        *full_slices, last_slice = slice_by_size(_sizes(buffered["text"]), limit)
        yield from (buffered[row_slice] for row_slice in full_slices)
        buffered = buffered[last_slice]
    if buffered is not None:
        yield buffered


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to chunks of whole texts as an Arrow UDF. Nulls are passed as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(_sizes(texts), CHUNK_BYTES)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    register_pickle_by_value()
    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so it isn't re-evaluated for each filter Catalyst pushes down.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures it.

    By default a batch holds 10,000 texts, and a task keeps several off-heap copies of it.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def _sizes(texts: pa.Array) -> np.ndarray:
    return np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), MIN_TEXT_BYTES)
