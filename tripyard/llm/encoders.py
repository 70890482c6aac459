"""Tokenizers applied word by word, with a bounded cache of encoded words.

The tokenizers used here never merge across the border between a word and
the white space after it, so a text's tokens are those of its words one
after the other. Most words repeat, so each is encoded once and looked up
afterwards. Texts that break this rule are encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripyard.llm.words import SEPARATORS, mix, span_hashes, text_buffer

# Encoded words kept by a Python worker; beyond these the cache starts anew.
CACHED_PIECES = 250_000
TABLE_BYTES = 48 << 20
# Longer words are encoded where they occur and not kept.
LONG_WORD = 64
# New words handed to a tokenizer as one text.
JOINED_WORDS = 1000
# How vocabularies write the space before a word, or the end of one.
SPACE = "\u0120"
WORD_END = "</w>"

ALPHANUMERIC, MARKS = (np.isin(np.arange(256), list(chars.encode())) for chars in (ascii_letters + digits, punctuation.replace("'", "")))
BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SentencePieceCounter:
    """Exact sentencepiece token counts at the end of every word."""

    _RUNS = re.compile(" *[^ ]+| +")

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.known: dict[str, int] = {}
        self.one_space = len(self.model.encode("a ")) - len(self.model.encode("a"))

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, each without the one space that the model
        itself puts before it."""
        text = text.replace("▁", " ")
        pieces = text.split(" ")
        return pieces if "" not in pieces else [run[1:] for run in self._RUNS.findall(" " + text)]

    def prefix_counts(self, texts: list[str]) -> list[np.ndarray]:
        """Tokens up to the end of each word, for every text."""
        split = [self.pieces(text) if text else [] for text in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1)), strict=True))
        self.known[""] = self.one_space
        counts = [np.cumsum(np.fromiter(map(self.known.__getitem__, pieces), np.int32, len(pieces)), dtype=np.int32) for pieces in split]
        for piece in new:
            if len(piece) > LONG_WORD:
                del self.known[piece]
        return counts


class WordEncoder:
    """Token ids of whole Arrow arrays with a ``tokenizers`` model that never
    merges across the border between a word and the white space after it.

    Words are looked up in a table by their 64-bit hash. The table holds at
    most ``TABLE_BYTES`` and starts anew beyond that; words of more than
    ``LONG_WORD`` bytes never enter it. Texts in which a special token is
    spelled out, or in which other white space meets a space or line end, are
    encoded whole.
    """

    # White space that does not end a word here, next to white space that does.
    _MIXED_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][ \t-\r]"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.model = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.model.model)
        self.letters.pre_tokenizer = WhitespaceSplit()
        self.special = [token.content for token in self.model.get_added_tokens_decoder().values()]
        vocabulary = self.model.get_vocab()
        self.size = max(vocabulary.values()) + 1
        # Byte-level vocabularies write the space before a word into its first
        # token; the others mark a word's last token instead.
        self.ends_marked = any(token.endswith(WORD_END) for token in vocabulary)
        marked = [number for token, number in vocabulary.items() if (token.endswith(WORD_END) if self.ends_marked else token.startswith(SPACE))]
        self.marked = np.zeros(self.size, dtype=bool)
        self.marked[marked] = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.place = self.sizes = np.zeros(0, np.int64)

    def _encode_each(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype=np.uint32) for found in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of A-Z and a-z, and their number for each word. Many
        are encoded as one text and told apart by the marked tokens."""
        sizes, ids = [self.ids[:0].astype(np.int64)], [self.ids[:0]]
        for low in range(0, len(words), JOINED_WORDS):
            text = " ".join(words[low : low + JOINED_WORDS])
            text = text.lower() if self.ends_marked else SPACE + text.replace(" ", " " + SPACE)
            found = np.array(self.letters.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
            edges = np.flatnonzero(self.marked[found])
            sizes.append(np.diff(edges, prepend=-1) if self.ends_marked else np.diff(edges, append=len(found)))
            ids.append(found)
        return np.concatenate(sizes), np.concatenate(ids)

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all their ids in a row."""
        letters = [word[1:] if word[0] == " " else "" for word in words]
        plain = np.fromiter((word.isascii() and word.isalpha() for word in letters), bool, len(words))
        sizes, ids = self._encode_plain([letters[i] for i in np.flatnonzero(plain)])
        others = self._encode_each([words[i] for i in np.flatnonzero(~plain)])
        found = np.concatenate([sizes, np.array([len(x) for x in others], np.int64)])
        order = np.argsort(np.argsort(~plain, kind="stable"))
        return found[order], runs(np.concatenate([ids, *others]), (np.cumsum(found) - found)[order], found[order])

    def _words_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of the texts, where each word begins and ends, and the first
        word of each text. The white space before a word belongs to it;
        punctuation after a letter or digit begins a word of its own."""
        data, offsets = text_buffer(texts)
        gap = SEPARATORS[data]
        first = np.zeros(len(data), dtype=bool)
        first[1:] = (gap[1:] & ~gap[:-1]) | (MARKS[data[1:]] & ALPHANUMERIC[data[:-1]])
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(first)
        return data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in a row, and the place where each text begins
        (and the last one ends). Null texts have no ids."""
        whole = pc.match_substring_regex(texts, self._MIXED_SPACE)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        alone = np.flatnonzero(whole.fill_null(False).to_numpy(zero_copy_only=False))
        split = texts if not len(alone) else pc.if_else(whole, "", texts)
        data, starts, ends, first = self._words_of(split)
        hashes, one, again = np.unique(span_hashes(data, starts, BYTE_KEYS), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, hashes), max(0, len(self.keys) - 1))
        new = self.keys[at] != hashes if len(self.keys) else np.ones(len(hashes), bool)
        raw = data.tobytes()
        sizes, ids = self._encode_new([raw[a:b].decode() for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist(), strict=True)])
        size, place = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        size[~new], place[~new] = self.sizes[at[~new]], self.place[at[~new]]
        size[new], place[new] = sizes, np.cumsum(sizes) - sizes + len(self.ids)
        out, edges = runs(np.concatenate([self.ids, ids]), place[again], size[again]), np.zeros(len(starts) + 1, np.int64)
        np.cumsum(size[again], out=edges[1:])
        short = (ends - starts)[one[new]] <= LONG_WORD
        self._learn(hashes[new][short], sizes[short], ids[np.repeat(short, sizes)])
        if not len(alone):
            return out, edges[first]
        parts = np.split(out, edges[first][1:-1])
        for row, found in zip(alone, self._encode_each(texts.take(pa.array(alone)).to_pylist()), strict=True):
            parts[row] = found
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def _learn(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Add new words, sorted by key, to the table."""
        if 24 * (len(self.keys) + len(keys)) + 4 * (len(self.ids) + len(ids)) > TABLE_BYTES:
            self._forget()
        if 24 * len(keys) + 4 * len(ids) > TABLE_BYTES:
            return
        at, place = np.searchsorted(self.keys, keys), np.cumsum(sizes) - sizes + len(self.ids)
        self.keys, self.sizes, self.place = np.insert(self.keys, at, keys), np.insert(self.sizes, at, sizes), np.insert(self.place, at, place)
        self.ids = np.concatenate([self.ids, ids])


def runs(pool: np.ndarray, place: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``sizes`` values that begin at ``place`` in ``pool``, in a row."""
    before = np.cumsum(sizes) - sizes
    return pool[np.arange(int(sizes.sum())) + np.repeat(place - before, sizes)]


@lru_cache(maxsize=2)
def sentencepiece_counter(path: str) -> SentencePieceCounter:
    return SentencePieceCounter(path)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
