"""Static rANS (range asymmetric numeral systems) codec for token ids (Duda, 2013; Giesen, 2014).

A stream is split into blocks that share only a frequency table. Within a block, ids are assigned
round-robin to lanes, whose 32-bit words are interleaved. Each block has a checkpoint with the end
offset of its words, the initial decoder state of each lane, and the CRC-32 of its ids. Blocks can
therefore be decoded in parallel or individually.
"""

import zlib
from dataclasses import dataclass

import numpy as np

from kerbline.llm.arrays import lengths_to_offsets

NUM_LANES = 32
IDS_PER_BLOCK = 2**14
STATE_LOWER_BOUND = np.uint64(2**31)
TABLE_ENTRY_DTYPE = np.dtype([("id", "<u4"), ("frequency", "<u4")])
CHECKPOINT_DTYPE = np.dtype(
    [("words_end", "<i8"), ("crc32", "<u4"), ("states", "<u8", NUM_LANES)]
)


class CorruptDataError(ValueError):
    """Raised when stored bytes do not match their checksum."""


@dataclass(frozen=True)
class CodecMetadata:
    """Metadata needed to decode a word stream. Each block holds ``steps`` ids per lane."""

    table: np.ndarray
    checkpoints: np.ndarray
    steps: int

    @property
    def block_ids(self) -> int:
        """The number of ids in each block; the stream is padded to a whole number of blocks."""
        return self.steps * NUM_LANES

    def word_bounds(self, blocks: range) -> np.ndarray:
        """Return the starting word offsets of consecutive blocks, plus the final end offset."""
        return np.append(0, self.checkpoints["words_end"])[
            blocks.start : blocks.stop + 1
        ]


def encode(ids: np.ndarray) -> tuple[CodecMetadata, np.ndarray]:
    """Encode a non-empty array of ids, returning the codec metadata and encoded words."""
    table = _frequency_table(ids)
    frequencies, starts, precision = _intervals(table)
    num_blocks = -(-len(ids) // IDS_PER_BLOCK)
    steps = -(-len(ids) // (num_blocks * NUM_LANES))
    padded = np.full(
        num_blocks * steps * NUM_LANES, table["id"][frequencies.argmax()], "<u4"
    )
    padded[: len(ids)] = ids
    padded = padded.reshape(num_blocks, steps, NUM_LANES)
    id_to_symbol = np.zeros(table["id"][-1] + 1, np.intp)
    id_to_symbol[table["id"]] = np.arange(len(table))

    states = np.full((num_blocks, NUM_LANES), STATE_LOWER_BOUND)
    words = np.empty_like(padded)
    emitted = np.empty(padded.shape, bool)
    for step in reversed(range(steps)):
        symbols = id_to_symbol.take(padded[:, step])
        frequency = frequencies.take(symbols)
        needs_renorm = states >= frequency << (63 - precision)
        words[:, step], emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            states >> (needs_renorm * np.uint64(32)), frequency
        )
        states = (quotient << precision) + remainder + starts.take(symbols)

    checkpoints = np.empty(num_blocks, CHECKPOINT_DTYPE)
    checkpoints["words_end"] = np.cumsum([np.count_nonzero(block) for block in emitted])
    checkpoints["crc32"] = [zlib.crc32(block) for block in padded]
    checkpoints["states"] = states
    return CodecMetadata(table, checkpoints, steps), words[emitted]


def decode(metadata: CodecMetadata, blocks: range, words: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks into ids, including padding, and verify their checksums.

    ``words`` must contain only the words of the requested blocks.
    """
    frequencies, starts, precision = _intervals(metadata.table)
    slot_to_symbol = np.repeat(
        np.arange(len(frequencies), dtype=np.uint32), metadata.table["frequency"]
    )
    symbol_to_id = np.ascontiguousarray(metadata.table["id"])
    checkpoints = metadata.checkpoints[blocks.start : blocks.stop]
    word_offsets = metadata.word_bounds(blocks)
    cursors = word_offsets[:-1] - word_offsets[0]
    # Corrupt input may cause reads past the end. A sentinel word lets the checksum report it.
    words = np.append(words, np.uint32(0))

    states = checkpoints["states"].flatten()
    ids = np.empty((len(blocks), metadata.steps, NUM_LANES), "<u4")
    for step in range(metadata.steps):
        slots = states & np.uint64(2**precision - 1)
        symbols = slot_to_symbol.take(slots.view(np.int64)).astype(np.intp)
        ids[:, step] = symbol_to_id.take(symbols).reshape(-1, NUM_LANES)
        states = (
            frequencies.take(symbols) * (states >> precision)
            + slots
            - starts.take(symbols)
        )
        renorm_lanes = np.flatnonzero(states < STATE_LOWER_BOUND)
        block = renorm_lanes // NUM_LANES
        words_read = np.bincount(block, minlength=len(blocks))
        cursors += words_read
        word_indices = (cursors - np.cumsum(words_read))[block] + np.arange(
            len(renorm_lanes)
        )
        states[renorm_lanes] = states[renorm_lanes] << 32 | words.take(
            word_indices, mode="clip"
        )

    for block_index, block, expected_crc in zip(
        blocks, ids, checkpoints["crc32"], strict=True
    ):
        if zlib.crc32(block) != expected_crc:
            raise CorruptDataError(f"block {block_index} does not match its checksum")
    return ids.ravel()


def _frequency_table(ids: np.ndarray) -> np.ndarray:
    """Return the distinct ids, with frequencies of at least 1 that sum to a power of two."""
    counts = np.bincount(ids)
    distinct_ids = np.flatnonzero(counts)
    total = 2 ** max(12, len(distinct_ids).bit_length() + 4)
    frequencies = 1 + counts[distinct_ids] * (total - len(distinct_ids)) // len(ids)
    frequencies[frequencies.argmax()] += total - frequencies.sum()
    return np.rec.fromarrays([distinct_ids, frequencies], TABLE_ENTRY_DTYPE)


def _intervals(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the width and start of each symbol's interval, and the precision in bits."""
    offsets = lengths_to_offsets(table["frequency"]).astype(np.uint64)
    return np.diff(offsets), offsets[:-1], int(offsets[-1]).bit_length() - 1
