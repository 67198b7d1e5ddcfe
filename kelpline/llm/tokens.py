"""Token ids of whole texts by a public tokenizer file.

The tokenizer drops white space and never merges across it, so a text's ids are those of its
space-separated words in a row. Each distinct word is encoded once by the library and kept.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END = 1  # closes every document
_BREAK = "<|startoftext|>"
_CLOSE = "</w>"  # ends the last token of every piece that is never merged with the next
_LETTERS = "a-zß-öø-ÿ"  # these make one piece, and no step before the encoding changes them
_MARKS = r"!-&(-/:-@\[-`{-~"  # all of ASCII but the apostrophe, which may start a piece with letters
_MOST_WORDS = 600_000  # per process; beyond it only the words of the current texts are kept
_loaded: dict[str, "WordEncoder"] = {}


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.split_id = self.tokenizer.token_to_id(_BREAK)
        self.width = np.uint16 if self.tokenizer.get_vocab_size() <= 65536 else np.uint32
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(_CLOSE)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, words: list[str], between: str = "") -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([between.join(words)], add_special_tokens=False)[0].ids, self.width)

    def _keep(self, words: list[str], ids: np.ndarray, start: np.ndarray, stop: np.ndarray) -> None:
        data, size = ids.tobytes(), ids.itemsize
        for word, a, b in zip(words, (start * size).tolist(), (stop * size).tolist(), strict=True):
            self.known[word] = data[a:b]

    def _learn(self, words: list[str]) -> None:
        only_letters = re.compile(f"[{_LETTERS}]+").fullmatch
        letters = [w for w in words if only_letters(w)]
        others = [w for w in words if not only_letters(w)]
        plain = [w for w in others if _BREAK not in w]
        # The library takes about half the time for words between spaces, but only those of one piece can be told apart.
        for at in range(0, len(letters), 500):
            some = letters[at : at + 500]
            ids = self._ids(some, " ")
            stop = np.flatnonzero(self.closes[ids]) + 1
            self._keep(some, ids, np.append(0, stop[:-1]), stop)
        for at in range(0, len(plain), 500):
            some = plain[at : at + 500]
            ids = self._ids(some, _BREAK)
            cuts = np.flatnonzero(ids == self.split_id)
            self._keep(some, ids, np.append(0, cuts + 1), np.append(cuts, len(ids)))
        for word in others:
            if _BREAK in word:
                self.known[word] = self._ids([word]).tobytes()

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by the end id, and the offsets between texts."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        spaced = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        if not pc.any(pc.match_substring(spaced, "<|")).as_py():
            # Case is dropped and marks after a letter are a piece of their own in any case; doing
            # both here leaves fewer distinct words. Special tokens are spelt with case and marks.
            spaced = pc.replace_substring_regex(pc.ascii_lower(spaced), f"([{_LETTERS}])([{_MARKS}]+ )", "\\1 \\2")
        lists = pc.split_pattern(spaced, " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        coded = list(map(self.known.get, distinct))
        if None in coded:
            if len(self.known) > _MOST_WORDS:
                self.known = {w: ids for w, ids in zip(distinct, coded) if ids is not None}
            self._learn([w for w in distinct if w not in self.known])
            coded = list(map(self.known.get, distinct))
        size = np.fromiter(map(len, coded), np.int64, len(coded)) // np.dtype(self.width).itemsize
        pool = np.frombuffer(b"".join(coded) + b"\0" * 4, self.width)
        begin = np.cumsum(size) - size
        which = words.indices.to_numpy(zero_copy_only=False)
        # One place for the end id is left after the last word of each text.
        last = np.diff(lists.offsets.to_numpy()).cumsum() - 1
        length = size[which]
        room = length.copy()
        room[last] += 1
        stop = np.cumsum(room)
        source = np.repeat(begin[which] - (stop - room), room) + np.arange(stop[-1] if len(stop) else 0)
        out = pool[np.minimum(source, len(pool) - 1)].astype(np.uint32)
        ends = stop[last]
        out[ends - 1] = END
        return out, np.concatenate([[0], ends])


def encoder(path: str) -> WordEncoder:
    """The encoder of this process for a tokenizer file."""
    if path not in _loaded:
        _loaded[path] = WordEncoder(path)
    return _loaded[path]


def forget_encoders() -> None:
    """Free what this process has kept for encoding."""
    _loaded.clear()
