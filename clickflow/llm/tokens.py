"""Token ids of whole texts by a public tokenizer file, with a cache of words."""

from __future__ import annotations

import functools
import itertools
import re
import struct
from collections.abc import Iterator
from contextlib import contextmanager

from tokenizers import Tokenizer

from clickflow.llm.memory import release_memory

# White space and the word after it. No token of the supported vocabularies
# spans the place where a word ends and white space begins, so the ids of a
# text are those of its pieces. The four separators below are no white space to
# the tokenizers.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# A line break alone before a word is a token of its own.
NEW_LINE = re.compile(r"\n(\S+)")
# Where white space stands before a space, a text can't be cut at each space.
SPACED = re.compile(r"\s ")
# Marks may join a capital but not its small letter, or the reverse, so a text with
# marks can't be lower-cased before the tokenizer sees it.
MARKS_OR_SEPARATORS = re.compile("[\u0300-\u036f\x1c-\x1f]")
LETTERS = "".join(c for c in map(chr, range(65, 256)) if c.isalpha() and c not in "ªµº")
# A word of these letters, and ASCII punctuation after it.
PLAIN = re.compile(rf"( ?[{LETTERS}]+)([!-/:-@\[-^`{{-~]*)")
# A word with ASCII punctuation after it: the ids of the two just follow each other. Other
# letters may turn into a letter and a mark, which a tokenizer then joins to the punctuation.
PUNCTUATED = re.compile(rf"(.*[{LETTERS}])([!-/:-@\[-^`{{-~]+)", re.DOTALL)
LONGEST_KEPT = 64
MOST_KEPT = 500_000
WORDS_BETWEEN_PARTITIONS = 200_000  # about 30 MB in each Python worker


class WordIds(dict):
    """From a piece of text to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content.encode().lower() for token in added]
        self.model = self.tokenizer.model
        whole = functools.partial(self.tokenizer.encode, add_special_tokens=False)
        self.folds = whole(" A\nB ").ids == whole("a b").ids  # case and the kind of white space don't matter
        # How the model is shown a letter, and a space before a word.
        self.shown = str.maketrans({c: self._shown(c) for c in LETTERS} | {" ": self._shown(" a")[:-1]})

    def _shown(self, text: str) -> str:
        normal = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normal.normalize_str(text) if normal else text)[0][0]

    def _ids(self, piece: str, plain: re.Match | None) -> bytes:
        if plain:
            if plain[2]:
                return self[plain[1]] + self[plain[2]]
            # Needs no normalisation or splitting, which take most of the time.
            ids = [token.id for token in self.model.tokenize(piece.translate(self.shown))]
        elif found := NEW_LINE.fullmatch(piece):
            return self["\n"] + self[found[1]]
        elif found := PUNCTUATED.fullmatch(piece):
            return self[found[1]] + self[found[2]]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        plain = PLAIN.fullmatch(piece)
        if not plain and len(parts := PIECE.findall(piece)) > 1:
            return b"".join(map(self.__getitem__, parts))
        ids = self._ids(piece, plain)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self._keep_first(WORDS_BETWEEN_PARTITIONS)
            self[piece] = ids
        return ids

    def _keep_first(self, most: int) -> None:
        """Forget all but the first ``most`` words. Frequent words are among the first."""
        first = dict(itertools.islice(self.items(), most))
        self.clear()
        self.update(first)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        low = text.encode().lower()  # A-Z only; fewer different words
        if any(name in low for name in self.added):  # such a token may span pieces or cut a word
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        folds = self.folds and not MARKS_OR_SEPARATORS.search(text)
        if folds:
            pieces = low.decode().split()
        elif "\0" in text or SPACED.search(text):
            pieces = PIECE.findall(text)
        else:  # the same words, cut before each space, which is faster
            pieces = text.replace(" ", "\0 ").split("\0")
        return b"".join(map(self.__getitem__, pieces))

    @contextmanager
    def kept_for_partition(self, most_after: int = 0) -> Iterator[WordIds]:
        """Forget the words at the end: Spark uses Python workers again, for tasks that need the memory.

        The first ``most_after`` words stay for the next partition, so most of the next
        texts' words are known from the start.
        """
        try:
            yield self
        finally:
            self._keep_first(most_after)
            release_memory()


@functools.cache
def word_ids(path: str) -> WordIds:
    """The tokenizer of a file, loaded once in each Python process."""
    return WordIds(path)
