"""Token ids of whole texts from a vocabulary file of the ``tokenizers`` library.

Byte-pair merges never cross the pre-token boundaries of a vocabulary, and a
single blank between two words is always such a boundary. So a text's ids are
its words' ids in a row, and each distinct word is encoded only once per
Python worker. Vocabularies with another pre-tokenizer encode whole texts.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MEMO_WORDS = 100_000
# Each slice of texts looks up its distinct words once, so larger ones take less time.
SLICE_BYTES = 6 << 20
END_MARKS = ".,;:!?"
BLANK = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]"
LOOSE_BLANK = rf"{BLANK} | {BLANK}|^ | $"
# Single line breaks between other characters than white space.
LINES = re.compile(r" ?\S+(\n\S+)+")
WORD_START = re.compile(r"(?<=\S) (?=\S)")
# Words of these letters alone pass every step before the byte-pair model as they are, but for their case.
PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
PROBES = ("a", "Word", "LETTERS", "Élan", "straße", "überÄÖÜ")
_loaded: dict[int, "WordTokenizer"] = {}


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


BYTE_LETTERS = byte_letters()


def parts_of(word: str) -> list[str]:
    """Parts of a word that are encoded on their own: lines, and a run of end marks after a letter."""
    out = []
    lines = word.split("\n") if "\n" in word and LINES.fullmatch(word) else [word]
    for k, line in enumerate(lines):
        if k:
            out.append("\n")
        core = line.rstrip(END_MARKS)
        # In lower case a letter may end with a mark of its own, as İ does.
        out += [core, line[len(core) :]] if core != line and core[-1:].lower()[-1:].isalpha() else [line]
    return out


class WordTokenizer:
    """Encodes columns of texts; nulls count as empty texts."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        config = json.loads(vocabulary)
        kind = json.dumps(config.get("pre_tokenizer"))
        self.marks = [t["content"] for t in config["added_tokens"]]
        suffix = bool(config["model"].get("end_of_word_suffix"))
        # Byte-level vocabularies keep the blank as part of the word that follows it.
        self.lead = "" if suffix else " "
        self.by_word = '"ByteLevel"' in kind and '"add_prefix_space": true' not in kind and bool(self.marks)
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.lower = '"Lowercase"' in json.dumps(config.get("normalizer"))
        self.direct = all(self._plain(self.lead + w) == self._one(self.lead + w) for w in PROBES)

    def _plain(self, word: str) -> bytes:
        """The ids of a ``PLAIN_WORD`` straight from the byte-pair model, which takes half the time."""
        word = word.lower() if self.lower else word
        return array("I", [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))]).tobytes()

    def _one(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words: plain ones one by one, others in one call, set apart by a token that none of them holds."""
        if self.direct:
            self.memo.update((w, self._plain(w)) for w in words if PLAIN_WORD.fullmatch(w))
            words = [w for w in words if w not in self.memo]
        mark = self.marks[0]
        plain = [w for w in words if not any(m in w for m in self.marks)]
        for start in range(0, len(plain), 500):
            part = plain[start : start + 500]
            # The quick form leaves out character offsets, which nobody needs here.
            found = self.tokenizer.encode_batch_fast([mark.join(part) + mark], add_special_tokens=False)[0].ids
            ids = np.array(found, "<u4")
            ends = np.flatnonzero(ids == self.tokenizer.token_to_id(mark))
            begin = 0
            for word, end in zip(part, ends.tolist(), strict=True):
                self.memo[word] = ids[begin:end].tobytes()
                begin = end + 1
        for word in words:
            if word not in self.memo:
                self.memo[word] = self._one(word)

    def _ids_of(self, words: list[str]) -> list[bytes]:
        memo = self.memo
        new = [w for w in words if w not in memo]
        if new and len(memo) > MEMO_WORDS:  # words that were used since the last time stay at hand
            self.older, self.memo = memo, {}
            memo, new = self.memo, words
        if new and self.older:
            memo.update((w, self.older[w]) for w in new if w in self.older)
            new = [w for w in new if w not in memo]
        if new:
            parts = {w: parts_of(w) for w in new}
            self._learn([p for p in {p for own in parts.values() for p in own} if p not in memo])
            memo.update((w, b"".join([memo[p] for p in own])) for w, own in parts.items() if len(own) > 1)
        return [memo[w] for w in words]

    def _words(self, texts: pa.Array) -> pa.ListArray:
        lists = pc.split_pattern(texts, " ")
        if not self.lead:
            return lists
        loose = np.flatnonzero(pc.match_substring_regex(texts, LOOSE_BLANK).to_numpy(zero_copy_only=False))
        if len(loose):  # blanks beside other white space belong to it, not to a word
            own = pa.array([WORD_START.split(t) for t in texts.take(pa.array(loose)).to_pylist()], lists.type)
            order = np.arange(len(texts))
            order[loose] = len(texts) + np.arange(len(loose))
            lists = pa.concat_arrays([lists, own]).take(pa.array(order))
        return lists

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        if not self.by_word:
            coded = [self._one(t) for t in texts.to_pylist()]
            return np.frombuffer(b"".join(coded), "<u4"), np.array([len(c) // 4 for c in coded])
        lists = self._words(texts)
        sizes = pc.list_value_length(lists).to_numpy()
        first = np.cumsum(sizes) - sizes
        words = lists.flatten()
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        known = [self.lead + w for w in coded.dictionary.to_pylist()]
        if self.lead:
            codes[first] = len(known) + np.arange(len(first))
            known += words.take(pa.array(first)).to_pylist()
        ids = self._ids_of(known)
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begin = np.cumsum(length) - length
        each = length[codes]
        ends = np.cumsum(each)
        at = np.arange(ends[-1]) + np.repeat(begin[codes] - (ends - each), each)
        return np.frombuffer(b"".join(ids), "<u4")[at], np.add.reduceat(each, first)


def tokenizer_of(vocabulary: str) -> WordTokenizer:
    """The tokenizer of a vocabulary, kept by each Python worker between tasks."""
    key = hash(vocabulary)
    if key not in _loaded:
        _loaded[key] = WordTokenizer(vocabulary)
    return _loaded[key]
