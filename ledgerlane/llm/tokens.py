"""Byte-level BPE token ids of whole Arrow columns.

Texts repeat their words, so a column is first cut into the tokenizer's word
pieces with numpy, and each distinct piece is encoded once.  The cut follows the
pattern below for texts of common scripts without apostrophes; all other texts, and
those that spell out the end-of-text token, go through the tokenizer itself.
"""

from __future__ import annotations

import base64
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlane.llm.words import WordHasher, text_bytes

# How this vocabulary splits a text before it merges bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
# The one token that a text may spell out; its id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"
COMMON_CHARS = 0x3000
CACHED_PIECES = 300_000


def ranks_path(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class TokenEncoder:
    """Encodes text columns with the byte-level BPE vocabulary of a rank file."""

    def __init__(self, ranks: bytes) -> None:
        import regex
        import tiktoken
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=PATTERN, special_tokens={END_OF_TEXT: len(pairs)},
            mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        self.hasher = WordHasher(fold_case=False)
        self.kind = np.full(COMMON_CHARS, 3, np.uint8)
        chars = "".join(map(chr, range(COMMON_CHARS)))
        for code, name in ((0, "White_Space"), (1, "L"), (2, "N")):
            self.kind[[m.start() for m in regex.finditer(rf"\p{{{name}}}", chars)]] = code
        self.pieces: dict[int, list[int]] = {}

    def _cut(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mark where pieces start; ``ends`` marks each text's last character."""
        kind = self.kind[codes]
        space = kind == 0
        begin = np.ones(len(codes), bool)
        begin[1:] = ends[:-1]
        change = np.ones(len(codes), bool)
        change[1:] = kind[1:] != kind[:-1]
        start = begin | change
        # A blank joins the piece after it; of longer white space, only the last character can.
        last = np.zeros(len(codes), bool)
        last[:-1] = space[:-1] & ~space[1:] & ~ends[:-1]
        start |= last
        start[1:] &= ~(last[:-1] & (codes[:-1] == 32))
        return start

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts in one array, and each text's bounds."""
        data, bounds = text_bytes(column)
        rows = len(bounds) - 1
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(rows + 1, np.int64)
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        at_byte = np.flatnonzero((data & 0xC0) != 0x80)
        char_bounds = np.searchsorted(at_byte, bounds)
        odd = np.concatenate([[0], np.cumsum((codes >= COMMON_CHARS) | (codes == 39))])
        own_way = odd[char_bounds[1:]] > odd[char_bounds[:-1]]
        own_way |= pc.fill_null(pc.match_substring(column, END_OF_TEXT), False).to_numpy(
            zero_copy_only=False)
        ends = np.zeros(len(codes), bool)
        ends[char_bounds[1:][np.diff(char_bounds) > 0] - 1] = True
        starts = at_byte[self._cut(np.minimum(codes, COMMON_CHARS - 1), ends)]
        stops = np.append(starts[1:], len(data))
        row = np.searchsorted(bounds, starts, "right") - 1
        plain = ~own_way[row]
        starts, stops, row = starts[plain], stops[plain], row[plain]
        hashes, first, which = np.unique(self.hasher.hash_spans(data, starts, stops),
                                         return_index=True, return_inverse=True)
        ids = [self.pieces.get(h) for h in hashes.tolist()]
        raw, encode = data.tobytes(), self.encoding._core_bpe.encode_single_piece
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        for i in [i for i, known in enumerate(ids) if known is None]:
            at = first[i]
            ids[i] = self.pieces[int(hashes[i])] = encode(raw[starts[at]:stops[at]])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        begins = np.cumsum(sizes) - sizes
        lengths = sizes[which]
        out_ends = np.cumsum(lengths)
        total = int(out_ends[-1]) if len(out_ends) else 0
        out = flat[np.arange(total) + np.repeat(begins[which] - out_ends + lengths, lengths)]
        counts = np.bincount(row, lengths, minlength=rows).astype(np.int64)
        if own_way.any():
            parts = np.split(out, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(own_way):
                text = raw[bounds[i]:bounds[i + 1]].decode("utf-8")
                parts[i] = np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)
                counts[i] = len(parts[i])
            out = np.concatenate(parts)
        return out, np.concatenate([[0], np.cumsum(counts)])
