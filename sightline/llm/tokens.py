"""Token ids of whole texts from a tokenizer file, with a cache of words."""

from __future__ import annotations

import functools
import json
import os
import string
import struct
import unicodedata
from collections.abc import Iterable
from pathlib import Path

from tokenizers import Tokenizer
from tokenizers.normalizers import ByteLevel

#: Words whose ids a worker keeps (about 200 bytes each); beyond it the next text starts the cache anew.
CACHED_WORDS = 400_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIds(dict[bytes, bytes]):
    """Ids of words, each found when it is first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._byte_letters = ByteLevel().normalize_str

    def __missing__(self, word: bytes) -> bytes:
        text = unicodedata.normalize("NFC", word.decode()).lower()
        core = text.rstrip(string.punctuation)
        if not core.isalpha() or max(core) >= "ɐ":
            ids = _packed(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        elif core != text:
            # Letters and the punctuation behind them are never merged.
            ids = self[core.encode()] + self[text[len(core) :].encode()]
        else:
            # Letters alone need no normalising or splitting once they are lower case.
            letters = core if core.isascii() else self._byte_letters(core)
            ids = _packed([token.id for token in self._merge(letters)])
        self[word] = ids
        return ids


class WordTokenizer:
    """Encodes texts with a BPE tokenizer that lower-cases and drops white space.

    Such a tokenizer treats each run of non-space characters on its own, so the
    ids of a text are those of its words in turn, and each word is encoded only
    once. The ids equal those of ``Tokenizer.encode`` on the whole text without
    special tokens added. Files of another kind are refused.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or not spec["model"].get("end_of_word_suffix"):
            raise ValueError("the tokenizer must lower-case, drop white space and mark word ends")
        self._known = _WordIds(Tokenizer.from_file(path))

    def encode(self, texts: Iterable[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit numbers."""
        coded = []
        for text in texts:
            if len(self._known) > CACHED_WORDS:
                self._known.clear()
            # Lower-casing first would turn other strings into special tokens.
            words = (text if b"|>" in text else text.lower()).split()
            coded.append(b"".join(map(self._known.__getitem__, words)))
        return coded


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
