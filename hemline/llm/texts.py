"""Byte-buffer representation of texts for vectorised splitting and counting without a Python call per word."""

import unicodedata
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemline.llm.arrays import bounds_of, segment_ids, chunk_by_size

# Bytes of text a task processes at a time; a longer text is its own chunk. Bounds memory without affecting results.
CHUNK_BYTES = 1 << 20

# Spark's default limit is 64 MB, and executors allocate buffers of that size off-heap.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_500_000

# Default word separators, used unless an operator defines its own.
WHITESPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def is_letter_or_mark(character: str) -> bool:
    """Check whether a character is a Unicode letter or mark. Many scripts write vowels as marks."""
    return unicodedata.category(character)[0] in "LM"


def is_alphanumeric(character: str) -> bool:
    """Check whether a character is a Unicode letter, mark or number."""
    return unicodedata.category(character)[0] in "LMN"


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, in reading order.

    Word ``i`` is ``vocabulary[ids[i]]``, spans bytes ``starts[i]:ends[i]`` of the buffer and belongs to
    text ``owners[i]``. Text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    def count(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, optionally only those selected by ``mask``."""
        if mask is None:
            return np.diff(self.bounds)
        return np.bincount(self.owners[mask], minlength=len(self.bounds) - 1)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 buffer; text ``t`` is ``data[bounds[t]:bounds[t + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, encoded: Sequence[bytes]) -> "Texts":
        """Concatenate UTF-8 encoded texts into one buffer."""
        return cls(b"".join(encoded), bounds_of([len(text) for text in encoded]))

    @classmethod
    def from_arrow(cls, strings: pa.Array) -> "Texts":
        """Concatenate an Arrow array of non-null strings into one buffer."""
        return cls.of(strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))

    def lower_ascii(self) -> "Texts":
        """Return a copy with A-Z lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def bytes_in(self, byte_values) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    def character_starts(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 character."""
        return np.frombuffer(self.data, np.uint8) & 0xC0 != 0x80

    def characters_where(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Return a byte mask of the characters matching ``predicate``, which is called once per distinct character."""
        mask = self.bytes_in(
            {byte for byte in range(128) if predicate(chr(byte))}
        ).copy()
        data = np.frombuffer(self.data, np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        unique_points, inverse = np.unique(
            code_points(data[non_ascii].tobytes().decode()), return_inverse=True
        )
        matches = np.array([predicate(chr(point)) for point in unique_points], bool)
        mask[non_ascii] = matches[inverse][np.cumsum(data[non_ascii] >= 0xC0) - 1]
        return mask

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def words(self, word_mask: np.ndarray, breaks: np.ndarray | None = None) -> Words:
        """Extract maximal runs of ``word_mask`` bytes, also splitting between texts and before each of ``breaks``."""
        is_boundary = np.ones(len(word_mask) + 1, bool)
        np.not_equal(word_mask[1:], word_mask[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        if breaks is not None:
            is_boundary[breaks] = True
        starts = np.flatnonzero(is_boundary[:-1] & word_mask)
        ends = np.flatnonzero(is_boundary[1:] & word_mask) + 1
        buffers = map(
            pa.py_buffer,
            (bounds_of(ends - starts), np.frombuffer(self.data, np.uint8)[word_mask]),
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        bounds = np.searchsorted(starts, self.bounds)
        return Words(
            encoded.dictionary, ids, starts, ends, segment_ids(np.diff(bounds)), bounds
        )

    def split(self, separators: bytes = WHITESPACE) -> Words:
        """Split the texts into non-empty words on ASCII ``separators``."""
        return self.words(~self.bytes_in(separators))


def clean_text() -> Column:
    """Normalise the ``text`` column for tasks: force valid UTF-8 and replace nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at a few megabytes for the session of ``df``, unless a limit is already configured."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def iter_text_chunks(
    strings: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a string array into chunks of whole texts, yielding each chunk with its row slice."""
    for row_slice in chunk_by_size(pc.binary_length(strings).to_numpy() + 1, max_bytes):
        yield row_slice, Texts.from_arrow(strings[row_slice])


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def annotate(
    docs: DataFrame,
    annotator: Callable[[Texts], Mapping[str, Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` to every row by calling ``annotator`` on each chunk of texts.

    No shuffle is needed, and only the text column is sent to the Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch):
                values = annotator(texts)
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result_col = temp_column_name()
    unpacked = {name: F.col(result_col)[name] for name in schema.names}
    return (
        limit_arrow_batch_size(docs)
        .withColumn(result_col, annotate_udf(clean_text()))
        .withColumns(unpacked)
        .drop(result_col)
    )
