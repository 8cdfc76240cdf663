"""Token ids of whole texts, computed once per distinct word.

In a vocabulary whose pieces never cross white space or punctuation, the ids
of a text are those of its words in order.  Arrow splits a batch of texts into
words and numbers the distinct ones; only words not met before go through the
tokenizer, all at once.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Latin letters and numerals below U+0180, where lower case and composition act on single characters.
_LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-ſ"
_NUMERALS = "0-9\xb2\xb3\xb9\xbc-\xbe"
_PIECES = re.compile(
    rf"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_NUMERALS}]|[^\s{_LETTERS}{_NUMERALS}]+"
)
_PLAIN = re.compile(f"[{_LETTERS}]+")
# Patterns for Arrow.  Left to the tokenizer itself: other scripts, combining marks, special tokens, odd controls.
_EXACT = r"[\x00\x1c-\x1f\x{85}\x{130}\x{180}-\x{10ffff}]|<\|"
# Apostrophes and Latin-1 signs join the signs beside them into one piece.
_JOINING = r"['\x{80}-\x{a9}\x{ab}-\x{b4}\x{b6}-\x{b9}\x{bb}-\x{bf}\x{d7}\x{f7}]"
_ASCII_SIGNS = r"([\x21-\x26\x28-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f\x01-\x08\x0e-\x1b]+)"
_WORD_END = "</w>"


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)} | {32: " "}


class WordTokenizer:
    """Ids of texts under a word-level BPE tokenizer.

    ``definition`` is the JSON text of a tokenizer for the ``tokenizers``
    library whose words end in ``</w>``.  The result equals ``encode(text,
    add_special_tokens=False)``.  At most about ``remember`` words are kept.
    """

    def __init__(self, definition: str, remember: int = 250_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self._exact = Tokenizer.from_str(definition)
        self._bare = Tokenizer(self._exact.model)
        self._bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocab = json.loads(definition)["model"]["vocab"]
        self._ends = np.zeros(max(vocab.values()) + 1, bool)
        self._ends[[i for t, i in vocab.items() if t.endswith(_WORD_END)]] = True
        self._letters = _byte_letters()
        self._words: dict[str, bytes] = {}
        self._remember = remember

    def _learn(self, pieces: list[str]) -> None:
        """Tokenise pieces that the splitting rule leaves whole."""
        text = " ".join(pieces).encode().decode("latin-1").translate(self._letters)
        ids = np.array(self._bare.encode(text, add_special_tokens=False).ids, "<u4")
        bounds = [0, *((np.flatnonzero(self._ends[ids]) + 1) * 4).tolist()]
        data = ids.tobytes()
        self._words.update(zip(pieces, (data[a:b] for a, b in pairwise(bounds)), strict=True))

    def _ids_of(self, words: list[str]) -> list[bytes]:
        known = self._words
        known[""] = b""
        new = [w for w in words if w not in known]
        if len(known) + len(new) > self._remember:
            known.clear()
            known[""] = b""
            new = [w for w in words if w]
        mixed = {w: _PIECES.findall(w) for w in new if not _PLAIN.fullmatch(w)}
        pieces = {w for w in new if w not in mixed}.union(*mixed.values()) - known.keys()
        if pieces:
            self._learn(list(pieces))
        for w, parts in mixed.items():
            known[w] = b"".join([known[p] for p in parts])
        return [known[w] for w in words]

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        given = pa.array(texts, pa.large_string())
        exact = np.flatnonzero(pc.match_substring_regex(given, _EXACT))
        joining = np.flatnonzero(pc.match_substring_regex(given, _JOINING))
        spaced = pc.replace_substring_regex(pc.utf8_lower(given), _ASCII_SIGNS, r" \1 ")
        if len(exact) or len(joining):
            spaced = spaced.to_numpy(zero_copy_only=False)
            for i in joining:
                spaced[i] = " ".join(_PIECES.findall(texts[i].lower()))
            spaced[exact] = ""
            spaced = pa.array(spaced, pa.large_string())
        split = pc.ascii_split_whitespace(spaced)
        if isinstance(split, pa.ChunkedArray):
            split = split.combine_chunks()
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        word_at = numbered.indices.to_numpy(zero_copy_only=False)
        ids = self._ids_of(words)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        store = np.frombuffer(b"".join(ids), "<u4")
        per_word = lengths[word_at]
        ends = np.cumsum(per_word)
        flat = store[np.repeat(starts[word_at] - ends + per_word, per_word) + np.arange(ends[-1] if len(ends) else 0)]
        text_ends = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        out = [flat[a:b] for a, b in pairwise(text_ends.tolist())]
        for i in exact:
            out[i] = np.array(self._exact.encode(texts[i], add_special_tokens=False).ids, "<u4")
        return out
