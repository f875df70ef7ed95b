"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

Texts are normalised here, which records where every byte came from. The ``sentencepiece`` library only
cuts the normalised words into pieces, each distinct word once. The pieces' lengths then project them
through the alignment to byte spans of the original. Nothing is shuffled.
"""

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hemline.llm.arrays import (
    as_lists,
    bounds_of,
    flatten_lists,
    segment_ids,
    chunk_by_size,
    concat_ranges,
)
from hemline.llm.normaliser import SPACE_MARK, CharacterMap, Normaliser
from hemline.llm.texts import Texts, annotate

DEFAULT_MODEL = "piece_bpe_32k.model"
IDS_PER_BATCH = 1 << 19

# Field numbers and enumeration values of SentencePiece's model file, a Protocol Buffers message.
MODEL_PIECES = 1
MODEL_TRAINER = 2
MODEL_NORMALISER = 3
PIECE_TEXT, PIECE_TYPE = 1, 3
TRAINER_MODEL_TYPE = 3
TRAINER_SPACE_AS_SUFFIX = 24
NORMALISER_MAP, NORMALISER_SWITCHES = 2, (3, 4, 5)
BPE_MODEL = 2
USER_DEFINED_PIECE = 4
BYTE_PIECE = 6

# A normaliser with an empty map and all three switches off. Appended to a model, it overrides the model's own.
NO_NORMALISATION = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"


def _read_varint(message: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while message[at] & 0x80:
        value = value | (message[at] & 0x7F) << shift
        shift = shift + 7
        at = at + 1
    return value | message[at] << shift, at + 1


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a Protocol Buffers message: integers as such, all others as bytes."""
    at = 0
    while at < len(message):
        tag, at = _read_varint(message, at)
        if tag & 7 == 0:
            value, at = _read_varint(message, at)
        else:
            size, at = (
                _read_varint(message, at)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, at)
            )
            value, at = message[at : at + size], at + size
        yield tag >> 3, value


class PieceModel:
    """A SentencePiece model file, ready to be sent to tasks."""

    def __init__(self, content: bytes):
        sections = defaultdict(list)
        for number, value in _iter_proto_fields(content):
            sections[number].append(value)
        pieces = [dict(_iter_proto_fields(piece)) for piece in sections[MODEL_PIECES]]
        trainer, spec = (
            dict(_iter_proto_fields(b"".join(sections[number])))
            for number in (MODEL_TRAINER, MODEL_NORMALISER)
        )
        compiled_map = spec.get(NORMALISER_MAP, b"")
        has_own_symbols = any(
            piece.get(PIECE_TYPE) == USER_DEFINED_PIECE for piece in pieces
        )
        if trainer.get(TRAINER_SPACE_AS_SUFFIX) or (compiled_map and has_own_symbols):
            raise ValueError(
                "Models that mark word ends, or exempt symbols from their character map, are unsupported"
            )
        switches = (bool(spec.get(number, True)) for number in NORMALISER_SWITCHES)
        self._normaliser = Normaliser(CharacterMap(compiled_map), *switches)
        self._cutter = SentencePieceProcessor(model_proto=content + NO_NORMALISATION)
        self._decoder = SentencePieceProcessor(model_proto=content)
        self._sizes = np.array(
            [
                1 if p.get(PIECE_TYPE) == BYTE_PIECE else len(p[PIECE_TEXT])
                for p in pieces
            ]
        )
        # Merges never cross the start of a word if no piece does, and words can then be cut one by one.
        spans_words = any(
            re.search("[^▁]▁", piece[PIECE_TEXT].decode()) for piece in pieces
        )
        self._by_word = trainer.get(TRAINER_MODEL_TYPE) == BPE_MODEL and not spans_words

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Read a model file; by default the 32,000-piece model in the folder that TOKENIZER_DIR names."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def __len__(self) -> int:
        return len(self._sizes)

    def _cut(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids and byte sizes of the pieces of normalised ``words``, and the words' bounds among them."""
        cut = self._cutter.encode(words, num_threads=1) if words else []
        ids = np.fromiter(chain.from_iterable(cut), np.int32)
        bounds = bounds_of(list(map(len, cut)))
        sizes = self._sizes[ids]
        unknown = ids == self._cutter.unk_id()
        for word in np.unique(
            np.searchsorted(bounds, np.flatnonzero(unknown), "right") - 1
        ):
            own = slice(bounds[word], bounds[word + 1])
            surfaces = [
                len(piece.encode())
                for piece in self._cutter.encode_as_pieces(words[word])
            ]
            sizes[own] = np.where(unknown[own], surfaces, sizes[own])
        return ids, sizes, bounds

    def encode(
        self, texts: Texts, add_start: bool, add_end: bool
    ) -> dict[str, pa.ListArray]:
        """Each text's ``ids``, with the ``starts`` and ``ends`` of their byte spans."""
        normalised, origins = zip(*map(self._normaliser.normalise, texts))
        normalised = Texts.of(normalised)
        origins = np.concatenate(origins)
        breaks = _word_starts(normalised) if self._by_word else None
        words = normalised.words(np.ones(len(normalised.data), bool), breaks)
        ids, sizes, word_bounds = self._cut(
            words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        counts = np.diff(word_bounds)[words.ids]
        pieces, bounds = (
            concat_ranges(word_bounds[words.ids], counts),
            bounds_of(counts)[words.bounds],
        )
        # The pieces tile the normalised texts, and every text has one more origin, for its end.
        sizes = sizes[pieces]
        ends = np.cumsum(sizes) + segment_ids(np.diff(bounds))
        columns = {
            "ids": ids[pieces],
            "starts": origins[ends - sizes],
            "ends": origins[ends],
        }
        if add_start:
            columns, bounds = _insert_piece(
                columns, bounds, bounds[:-1], self._decoder.bos_id(), 0
            )
        if add_end:
            columns, bounds = _insert_piece(
                columns,
                bounds,
                bounds[1:],
                self._decoder.eos_id(),
                np.diff(texts.bounds),
            )
        return {name: as_lists(values, bounds) for name, values in columns.items()}

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids."""
        values = flatten_lists(ids).tolist()
        bounds = bounds_of(ids.value_lengths().to_numpy())
        lists = [values[start:end] for start, end in pairwise(bounds.tolist())]
        return [self._decoder.decode(own) if own else "" for own in lists]


def _word_starts(normalised: Texts) -> np.ndarray:
    """The offsets of the space marks that do not follow another one."""
    data = np.frombuffer(normalised.data, np.uint8)
    marks = np.flatnonzero(
        (data[:-2] == SPACE_MARK[0])
        & (data[1:-1] == SPACE_MARK[1])
        & (data[2:] == SPACE_MARK[2])
    )
    return marks[np.diff(marks, prepend=-len(data)) != len(SPACE_MARK)]


def _insert_piece(
    columns: dict, bounds: np.ndarray, places: np.ndarray, piece_id: int, offsets
) -> tuple[dict, np.ndarray]:
    """Give every text one more piece, with an empty span at its offset."""
    added = {"ids": piece_id, "starts": offsets, "ends": offsets}
    return {
        name: np.insert(columns[name], places, added[name]) for name in added
    }, bounds + np.arange(len(bounds))


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    add_start: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``ids``, exactly as the library encodes each whole text, and the ``starts`` and ``ends`` of their spans.

    Spans count UTF-8 bytes of the original text, ends exclusive. Where a character takes several pieces,
    the last one gets its span and the others are empty; the start and end ids have empty spans at the
    text's ends. ``round_trip`` also adds ``decoded``, the text that the ids give back. A null or empty text
    gets only the start and end ids. Rows are independent, so repeats and nulls elsewhere change nothing,
    and the new columns replace any of the same name.
    """

    def encode(texts: Texts) -> dict:
        columns = model.encode(texts, add_start, add_end)
        return (
            columns | {"decoded": model.decode(columns["ids"])}
            if round_trip
            else columns
        )

    spans = "ids array<int>, starts array<int>, ends array<int>"
    return annotate(docs, encode, f"{spans}, decoded string" if round_trip else spans)


def decode_pieces(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``. Null lists are empty; null and unknown ids are skipped."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in chunk_by_size(batch.value_lengths().to_numpy(), IDS_PER_BATCH):
                yield pa.array(model.decode(batch[part]), pa.string())

    known = F.filter("ids", lambda piece_id: piece_id.between(0, len(model) - 1))
    return rows.withColumn(
        "decoded", decode(F.coalesce(known, F.array()).cast("array<int>"))
    )
