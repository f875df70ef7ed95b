"""SentencePiece text normalisation that tracks the source offset of every output byte.

A model stores its rewrite rules as a compiled character map: a double-array trie over UTF-8 bytes, and
a block of null-terminated replacements. At each position the longest matching prefix is replaced;
characters that match no rule are left unchanged.
"""

from dataclasses import dataclass

import numpy as np

from hemline.llm.arrays import concat_ranges

SPACE = ord(" ")
SPACE_MARK = "▁".encode()


class CharacterMap:
    """A compiled character map. An empty map has no rules."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        # Each trie unit packs its incoming byte label, an end-of-rule flag and the offset of its children.
        self._labels = units & (1 << 31 | 0xFF)
        self._ends_rule = (units >> 8 & 1).astype(bool)
        self._children = np.arange(len(units)) ^ (units >> 10 << (units >> 6 & 8))
        self._values = units & (1 << 31) - 1
        self._replacements = np.frombuffer(compiled[4 + trie_bytes :], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all ``starts`` at once; return each longest match's length and replacement offset."""
        match_lengths = np.zeros_like(starts)
        replacement_offsets = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.zeros_like(starts)
        depth = 0
        while len(active):
            next_bytes = data[starts[active] + depth]
            nodes = self._children[nodes] ^ next_bytes
            depth = depth + 1
            matched = self._labels[nodes] == next_bytes
            terminal = matched & self._ends_rule[nodes]
            match_lengths[active[terminal]], replacement_offsets[active[terminal]] = (
                depth,
                self._values[self._children[nodes[terminal]]],
            )
            can_advance = matched & (starts[active] + depth < len(data))
            active = active[can_advance]
            nodes = nodes[can_advance]
        return match_lengths, replacement_offsets

    def rewrite(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rewritten bytes, plus each segment's start offset in ``data`` and output length in bytes."""
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        lengths = np.diff(starts, append=len(data))
        if not len(self._labels):
            return data, starts, lengths
        match_lengths, replacement_offsets = self._longest_rules(data, starts)
        is_boundary = np.ones(len(starts), bool)
        for i in np.flatnonzero(match_lengths > lengths):
            if is_boundary[i]:
                is_boundary[
                    i + 1 : np.searchsorted(starts, starts[i] + match_lengths[i])
                ] = False
        has_rule = match_lengths > 0
        source_offsets = starts.copy()
        replacement_offsets = replacement_offsets[has_rule]
        lengths[has_rule] = (
            self._terminators[np.searchsorted(self._terminators, replacement_offsets)]
            - replacement_offsets
        )
        source_offsets[has_rule] = replacement_offsets
        indices = concat_ranges(source_offsets[is_boundary], lengths[is_boundary])
        from_rule = np.repeat(has_rule[is_boundary], lengths[is_boundary])
        output = np.where(
            from_rule,
            self._replacements.take(indices, mode="clip"),
            data.take(indices, mode="clip"),
        )
        return output, starts[is_boundary], lengths[is_boundary]


@dataclass(frozen=True)
class Normaliser:
    """A model's character map and whitespace options."""

    character_map: CharacterMap
    add_dummy_prefix: bool
    remove_extra_spaces: bool
    escape_spaces: bool

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset in ``text`` of each output byte, plus the end offset."""
        output, starts, lengths = self.character_map.rewrite(
            np.frombuffer(text, np.uint8)
        )
        source_offsets = np.repeat(starts, lengths)
        leading_spaces = 0
        if self.remove_extra_spaces:
            while (
                leading_spaces < len(starts)
                and lengths[leading_spaces] == 1
                and output[leading_spaces] == SPACE
            ):
                leading_spaces += 1
            is_space = output == SPACE
            keep_mask = ~(is_space & np.append(True, is_space[:-1]))
            output = output[keep_mask]
            source_offsets = source_offsets[keep_mask]
        prefix_offsets = starts[leading_spaces : leading_spaces + self.add_dummy_prefix]
        prefixed = b" " * len(prefix_offsets) + output.tobytes()
        space_symbol = SPACE_MARK if self.escape_spaces else b" "
        widths = 1 + (len(space_symbol) - 1) * (
            np.frombuffer(prefixed + b"\0", np.uint8) == SPACE
        )
        source_offsets = np.repeat(
            np.concatenate(
                [prefix_offsets, source_offsets, [len(text)]], dtype=np.int32
            ),
            widths,
        )
        normalised = prefixed.replace(b" ", space_symbol)
        end = len(normalised)
        while self.remove_extra_spaces and normalised.endswith(space_symbol, 0, end):
            end -= len(space_symbol)
        return normalised[:end], source_offsets[: end + 1]
