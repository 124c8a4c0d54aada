"""Token ids of texts, with the words that recur encoded once per Python worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache

VOCABULARY = "word_bpe_49k.json"

# The words of a lower-case text in Latin-1, split as the vocabulary's own pattern splits them.
LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
                         r"|[^a-z0-9\t-\r \x85\xa0\xaa\xb2\xb3\xb5\xb9\xba\xbc-\xbe\xdf-\xf6\xf8-\xff]+")
MOST_WORDS = 300_000  # remembered by each Python worker, about 60 MB; frequent words come early


def vocabulary_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Ids of a lower-casing word-level BPE vocabulary, as little-endian unsigned 32-bit bytes.

    A word's ids do not depend on its neighbours, so texts in Latin-1 are looked
    up word by word.  Other texts, and those with special tokens, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        import numpy as np
        return np.asarray(ids, dtype="<u4").tobytes()

    def encode_whole(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        if "<|" in text:
            return self.encode_whole(text)
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.encode_whole(text)
        words = LATIN_WORDS.findall(text.lower())
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            new = [w for w in set(words) if w not in self.known]
            found = {w: self._bytes(e.ids) for w, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))}
            if len(self.known) < MOST_WORDS:
                self.known.update(found)
            return b"".join([found[w] if w in found else self.known[w] for w in words])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
