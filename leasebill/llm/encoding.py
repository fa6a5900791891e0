"""Token ids of whole texts, through a cache of words that a worker has already encoded.

A vocabulary splits every text into words before it merges characters, so the
ids of a text are the ids of its words in order. Natural text repeats its
words; keeping their ids makes encoding several times faster than encoding
each text anew. Texts whose white space is irregular (doubled blanks, tabs and
the like) are encoded as a whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
BLOCK_CHARS = 1_000_000
# Signs that never merge with a letter before them. An apostrophe can, as in "it's".
MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_{|}~'
BETWEEN = "|"
# Words that keep their ids with BETWEEN on either side: Latin letters that stay letters in lower case.
plain_word = re.compile("[ \n]?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f]+").fullmatch


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Little-endian unsigned 32-bit ids of texts.

    ``blank_sensitive`` tells whether the vocabulary has other ids for a word
    after a blank than for one after a line feed or at the start of a text.
    At most ``cached`` words are kept; a text's first words tend to be the
    most frequent ones, so later words are encoded again instead.
    """

    def __init__(self, path: str, blank_sensitive: bool, cached: int = 400_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.controls = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.blank_sensitive, self.cached, self.known = blank_sensitive, cached, {}
        self.ignores_case = self._ids(["A"]) == self._ids(["a"])
        self.after_blank = self._tokens_after_blank() if blank_sensitive else None

    def _words(self, text: str) -> list[str] | None:
        """The words of a text, or None if its white space is irregular or it holds a control token.

        For a blank-sensitive vocabulary, a word keeps the line feed before
        it, and the first word has a tab in front.
        """
        words = text.split()
        if " ".join(words) != text.replace("\n", " ") or any(c in text for c in self.controls):
            return None
        if not self.blank_sensitive:
            return words
        return ("\t" + text.replace("\n", " \n")).split(" ")

    def _spelled(self, word: str) -> str:
        """The text that stands for a word."""
        if not self.blank_sensitive or word[0] == "\n":
            return word
        return word[1:] if word[0] == "\t" else " " + word

    def _ids(self, texts: list[str]) -> list[bytes]:
        # In small batches, and without the places of tokens in the text: both take more memory than the ids.
        parts = (texts[at:at + 2000] for at in range(0, len(texts), 2000))
        return [array("I", e.ids).tobytes() for p in parts for e in self.tokenizer.encode_batch_fast(p, add_special_tokens=False)]

    def _tokens_after_blank(self) -> np.ndarray:
        """For each id, whether its token begins with a blank."""
        blank = self.tokenizer.id_to_token(int(np.frombuffer(self._ids([" a"])[0], "<u4")[0]))[0]
        known = self.tokenizer.get_vocab()
        found = np.zeros(max(known.values()) + 1, dtype=bool)
        found[[i for token, i in known.items() if token.startswith(blank)]] = True
        return found

    def _joined_ids(self, words: list[str]) -> list[bytes]:
        """The ids of plain words, many encoded as one text: a text of its own for each costs more than its ids."""
        if not self.blank_sensitive:
            return self._separated_ids(words)
        # A word after a blank needs nothing else to be told from the word before it.
        order = sorted(range(len(words)), key=lambda i: words[i][0] != " ")
        words, found = [words[i] for i in order], [b""] * len(words)
        blanks = sum(w[0] == " " for w in words)
        ids = []
        for at in range(0, blanks, 2000):
            ids += self._ids_after_blanks(words[at:min(at + 2000, blanks)])
        for i, own in zip(order, ids + self._separated_ids(words[blanks:])):
            found[i] = own
        return found

    def _ids_after_blanks(self, words: list[str]) -> list[bytes]:
        ids = self._ids(["".join(words)])[0]
        starts = (np.flatnonzero(self.after_blank[np.frombuffer(ids, "<u4")]) * 4).tolist()
        if len(starts) != len(words):
            return self._separated_ids(words)
        return [ids[start:end] for start, end in zip(starts, [*starts[1:], len(ids)])]

    def _separated_ids(self, words: list[str]) -> list[bytes]:
        found, between = [], np.frombuffer(self._ids([BETWEEN])[0], "<u4")[0]
        for at in range(0, len(words), 2000):
            ids = self._ids([BETWEEN.join(words[at:at + 2000])])[0]
            start = 0
            for end in [*(np.flatnonzero(np.frombuffer(ids, "<u4") == between) * 4).tolist(), len(ids)]:
                found.append(ids[start:end])
                start = end + 4
        return found

    def _learn(self, new: set[str]) -> dict[str, bytes]:
        """The ids of words. Marks after a letter are a word of their own, and case may not matter."""
        known, parts = self.known, {}
        for word in new if self.ignores_case else [w for w in new if w[-1:] in MARKS]:
            stem = word.rstrip(MARKS)
            if not stem[-1:].lower().isalpha():
                stem = word
            marks = word[len(stem):]
            if self.ignores_case and stem.isascii():
                stem = stem.lower()
            if marks or stem != word:
                parts[word] = stem, marks
        stems = (new - parts.keys()) | {stem for stem, _ in parts.values() if stem not in known}
        spelled = {w: self._spelled(w) for w in stems}
        plain = [w for w, text in spelled.items() if plain_word(text)]
        found = dict(zip(plain, self._joined_ids([spelled[w] for w in plain]))) if plain else {}
        others = list(stems - found.keys())
        found.update(zip(others, self._ids([spelled[w] for w in others])))
        endings = list({marks for _, marks in parts.values()})
        endings = dict(zip(endings, self._ids(endings)))
        for word, (stem, marks) in parts.items():
            ids = found[stem] if stem in found else known[stem]
            found[word] = ids + endings[marks] if marks else ids
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; null counts as an empty text. Only some texts are held as words at a time."""
        found, block, size = [], [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                found += self._block(block)
                block, size = [], 0
        return found + self._block(block)

    def _block(self, texts: list[str]) -> list[bytes]:
        words = [self._words(t) for t in texts]
        whole = iter(self._ids([t for t, w in zip(texts, words) if t and w is None]))
        found = self._learn(set().union(*(w for w in words if w)).difference(self.known))
        full = len(self.known) >= self.cached
        self.known.update(found)
        ids = self.known.__getitem__
        encoded = [b"" if not t else next(whole) if w is None else b"".join(map(ids, w)) for t, w in zip(texts, words)]
        if full:
            for word in found:
                del self.known[word]
        return encoded


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, kept between batches."""
    return Encoder(path, blank_sensitive=os.path.basename(path) != WORD_VOCABULARY)
