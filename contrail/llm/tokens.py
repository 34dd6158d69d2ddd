"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import cache

import numpy as np

END_ID = 1

_MARKS = ".,!?;:*#%&$|"


class TextEncoder:
    """Encodes texts exactly as the library does, without special tokens, by the words in them.

    Where a tokenizer drops white space, a text's ids are its words' ids one after the other. Words
    recur, so each is encoded once and remembered (``remember`` of them at most, then it starts
    anew). Any other tokenizer encodes whole texts.
    """

    def __init__(self, path: str, remember: int = 900_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.remember, self.known = Tokenizer.from_file(path), remember, {"": b""}
        same = lambda a, *b: self.plain(a) == b"".join(map(self.plain, b))
        self.by_word = same("Ab, cd.\nE f", "ab", ",", "cd", ".", "e", "f") and same("É é", "é", "é")
        # ASCII letters reach the model as they are, so it can be asked directly
        self.plain_letters = self.by_word and all(
            self.plain(w) == np.array([t.id for t in self.tokenizer.model.tokenize(w)], np.uint32).tobytes() for w in ("the", "qzxv")
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True

    def plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def _learn_letters(self, words: list[str]) -> None:
        """Words of letters only end with the only end-of-word token that they have."""
        for k in range(0, len(words), 256):
            part = words[k : k + 256]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, np.uint32)
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(part):
                raw, at = ids.tobytes(), [0, *(4 * cuts).tolist()]
                self.known.update((w, raw[a:b]) for w, a, b in zip(part, at, at[1:], strict=False))
            else:
                self.known.update((w, self.plain(w)) for w in part)

    def _learn(self, words: set[str]) -> None:
        split, other = {}, []
        for w in words:
            stem = w.rstrip(_MARKS)
            if stem.isalpha() and max(stem) < "İ":  # beyond, lower case may depend on the library
                split[w] = stem.lower(), w[len(stem) :]
            else:
                other.append(w)
        stems = {s for s, _ in split.values() if s not in self.known}
        if self.plain_letters:
            tokenize = self.tokenizer.model.tokenize
            ascii_stems = [s for s in stems if s.isascii()]
            self.known.update((s, np.array([t.id for t in tokenize(s)], np.uint32).tobytes()) for s in ascii_stems)
            stems.difference_update(ascii_stems)
        self._learn_letters(sorted(stems))
        other += {m for _, m in split.values() if m not in self.known}
        for w, e in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False), strict=True):
            self.known[w] = np.array(e.ids, np.uint32).tobytes()
        self.known.update({w: self.known[s] + self.known[m] for w, (s, m) in split.items()})

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's ids followed by the end id; a null text counts as empty."""
        end, found = np.array([END_ID], np.uint32).tobytes(), []
        for text in texts:
            if not self.by_word:
                raw = self.plain(text or "")
            else:
                words = (text or "").replace("\n", " ").split(" ")
                try:
                    raw = b"".join(map(self.known.__getitem__, words))
                except KeyError:
                    if len(self.known) > self.remember:
                        self.known = {"": b""}
                    self._learn({w for w in words if w not in self.known})
                    raw = b"".join(map(self.known.__getitem__, words))
            found.append(np.frombuffer(raw + end, np.uint32))
        return found


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder for each worker process; its words stay known from task to task."""
    return TextEncoder(path)
