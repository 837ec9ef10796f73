"""Token ids of many texts, with each word encoded once per worker."""

from __future__ import annotations

import re
from functools import lru_cache
from string import ascii_letters, punctuation
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

from featurescreen.llm.word_hashes import byte_set, hashes_of, parts, spans

JOINED = 2000  # words encoded in one call
SPACES = b" \t\n\x0b\x0c\r"
SPACE, GAP = byte_set(SPACES), re.compile(b"[" + SPACES + b"]")
LETTER, MARK = byte_set(ascii_letters.encode()), byte_set(punctuation.replace("'", "").encode())
PART = 2 << 20  # bytes looked at together
ENTRY = 180  # bytes that a remembered word takes beside its letters and ids

# Byte-level tokenizers write bytes as printable characters: those of Latin-1 that are printable
# stand for themselves, the others follow from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + k for k, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


def byte_letters(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)


def split_words(data: bytes) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The text with ASCII words in lower case, and start, end and hash of each word.

    Marks after a letter are a word of their own. Other words keep their case, as a capital and
    an accent after it may become one character only in lower case.
    """
    raw, text = np.frombuffer(data, np.uint8), np.frombuffer(data.lower(), np.uint8).copy()
    inside = ~SPACE[text]
    starts, ends = spans(inside)
    of = lambda places: np.searchsorted(starts, places, "right") - 1
    wide = np.zeros(len(starts), bool)
    wide[of(np.flatnonzero(text > 127))] = True
    capitals = np.flatnonzero(raw != text)
    capitals = capitals[wide[of(capitals)]]
    text[capitals] = raw[capitals]
    cut = ends.copy()
    marked = np.flatnonzero(MARK[text[ends - 1]])
    while len(marked):
        cut[marked] -= 1
        marked = marked[cut[marked] > starts[marked]]
        marked = marked[MARK[text[cut[marked] - 1]]]
    cut = np.where((cut > starts) & LETTER[text[cut - 1]], cut, ends)
    parts = np.stack([starts, cut, cut, ends], axis=1).reshape(-1, 2)
    parts = parts[parts[:, 0] < parts[:, 1]]
    return text.tobytes(), parts[:, 0], parts[:, 1], hashes_of(text[inside], parts[:, 1] - parts[:, 0])


class WordEncoder:
    """Encodes texts with a tokenizer whose words never reach across white space.

    Such a tokenizer gives a text the ids of its words in turn, so a word seen before is looked up,
    once for each batch. Words that differ only in the marks after them, or in the case of A-Z, are
    encoded once. The memo holds about ``limit`` to twice as many bytes; words not asked for lately are
    forgotten first. Texts with the string of a special token are left to the tokenizer as they are.
    """

    def __init__(self, path: str, limit: int = 120 << 20):
        self.tokenizer, self.limit, self.held = Tokenizer.from_file(path), limit, 0
        self.memo: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        apart = [i for w in ("one", "two", ",", "3") for i in self.ids(w)]
        if self.ids("One \n two,\t3 ") != apart:
            raise ValueError(f"{path}: its words depend on what stands around them or on case; encode whole texts instead")
        # Letters in lower case may skip the tokenizer's rewriting of text if that leaves them as they are.
        model, samples = self.tokenizer.model, ("a", "zq", "information", "xkcdqwertyology", "déjà", "straße", "слово", "語")
        self.model = model if all(self.ids(w) == [t.id for t in model.tokenize(byte_letters(w))] for w in samples) else None

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def look_up(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word."""
        if self.held > self.limit:
            self.old, self.memo, self.held = self.memo, {}, 0
        memo = self.memo
        absent = [w for w in words if w not in memo]
        known = {w: self.old[w] for w in absent if w in self.old}
        new = self.learn([w for w in absent if w not in known])
        for found in (known, new):
            memo.update(found)
            self.held += sum(map(len, found)) + sum(map(len, found.values())) + ENTRY * len(found)
        return [memo[w] for w in words]

    def learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        found, rest = {}, []
        for w in words:
            text = w.decode()
            if self.model and text.isalpha() and (text.isascii() or text == text.lower() and is_normalized("NFC", text)):
                found[w] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(byte_letters(text))])
            else:
                rest.append(text)
        for k in range(0, len(rest), JOINED):
            part = rest[k : k + JOINED]
            coded = self.tokenizer.encode("\n".join(part), add_special_tokens=False)
            starts = np.cumsum([0, *(len(w) + 1 for w in part)])
            at = np.fromiter((a for a, _ in coded.offsets), np.int64, len(coded.ids))
            cuts = (4 * np.searchsorted(at, starts)).tolist()
            ids = np.array(coded.ids, dtype="<u4").tobytes()
            found.update((w.encode(), ids[a:b]) for w, a, b in zip(part, cuts, cuts[1:]))
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each UTF-8 text's ids as little-endian unsigned 32-bit integers."""
        if len(texts) == 1 and len(texts[0]) > PART and not self.is_special(texts[0]):
            return [b"".join(self.encode([p])[0] for p in parts(texts[0], PART // 2, GAP))]
        raw = b"\n".join(texts)
        data, starts, ends, hashes = split_words(raw)
        _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        found = self.look_up([data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        pool = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins, n = (np.cumsum(sizes) - sizes)[word], sizes[word]
        before = np.concatenate([[0], np.cumsum(n)])
        ids = pool[np.repeat(begins - before[:-1], n) + np.arange(before[-1])].tobytes()
        edges = (4 * before[np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))]).tolist()
        out = [ids[a:b] for a, b in zip(edges, edges[1:])]
        if self.is_special(raw):
            out = [np.array(self.ids(t.decode()), dtype="<u4").tobytes() if self.is_special(t) else x for t, x in zip(texts, out)]
        return out

    def is_special(self, text: bytes) -> bool:
        return any(s in text for s in self.special)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file and worker process, kept between tasks."""
    return WordEncoder(path)
