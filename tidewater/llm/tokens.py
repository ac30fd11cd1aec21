"""Token ids of whole texts with public tokenizer files."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words an encoder remembers before it starts afresh, about 200 bytes each.
MOST_KEPT = 500_000
#: Characters of the longest text that is not plain and is remembered like a word.
LONGEST_KEPT = 50
#: Matches text of Latin letters, digits and common signs without "<|", which begins special tokens.  Unicode
#: normalization leaves these characters alone and their lower case is among them.
PLAIN = re.compile(r"(?:[\0-;=-\u017F\u2010-\u2027]+|<(?!\|))*+").fullmatch
PART_CHARS = 1 << 20
#: Finds a comma or full stop between a word and a space, which is a word of its own.
LAST_SIGN = re.compile(r"[,.](?<=[a-z].)(?= )").sub
#: Characters of text whose words are looked up together.
GROUP_CHARS = 1 << 22
#: Byte-level files write each byte as one letter: itself, or for these bytes one from U+0100 on.
UNPRINTED = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = "".join(chr(0x100 + UNPRINTED.index(byte) if byte in UNPRINTED else byte) for byte in range(256))
#: How byte-level BPE files cut a text before merging.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+")
BETWEEN_WORDS = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
#: Private characters that stand in a marked text for a space inside white space, which starts no word, and for the
#: start of a word without a space before it.
INNER_SPACE, NO_SPACE = "\uE000", "\uE001"
WHITE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: Finds spaces between other white space.  A special token ends white space as the end of a text does.
INNER_SPACES = re.compile(rf" (?<=[{WHITE}] )(?=[{WHITE}]|<\||\Z)").sub
#: Finds a comma or full stop between a letter and a space, which is a word of its own.
SIGN_BEFORE_SPACE = re.compile(r"[,.](?<=[a-z].)(?= [A-Za-z])").sub


def parts(text: str, size: int = PART_CHARS) -> Iterator[tuple[bool, str]]:
    """The text in order, cut at spaces into parts of about ``size`` characters or less, and whether each is plain."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + size)
        part = text[start:end if end >= 0 else len(text)]
        start += len(part)
        if PLAIN(part):
            yield True, part
        else:
            for plain, pieces in groupby(part.split(" "), lambda piece: PLAIN(piece) is not None):
                yield plain, " ".join(pieces)


def _groups(items: Iterable, n_chars: Callable[[object], int]) -> Iterator[list]:
    """The items in order, in lists that end once they hold ``GROUP_CHARS`` characters."""
    group, size = [], 0
    for item in items:
        group.append(item)
        size += n_chars(item)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _compiled(pattern: str) -> re.Pattern:
    """A tokenizer file's pattern for plain text, with its character classes written out."""
    for name, initial in ((r"\p{L}", "L"), (r"\p{N}", "N")):
        pattern = pattern.replace(name, "".join(c for c in map(chr, range(0x180)) if category(c)[0] == initial))
    return re.compile(pattern.replace(r"\s", r"\t-\r \x85\xA0"))


def _byte_letters(word: str) -> str:
    """The word as byte-level files write it."""
    if word.isascii() and word.isprintable():
        return word.replace(" ", BYTE_LETTERS[32])
    return word.encode().decode("latin-1").translate(BYTE_LETTERS)


def _from_pieces(texts: list[str], ids_of: Callable[[pa.Array], list[bytes]], kind: np.dtype) -> Iterator[np.ndarray]:
    """The ids of every text, put together from those of its pieces between spaces.

    ``ids_of`` gets the distinct pieces of all texts and returns the ids of each.
    """
    split = pc.split_pattern(pa.array(texts, pa.string()), " ")
    pieces = split.flatten().dictionary_encode()
    _, offsets, ids = pa.array(ids_of(pieces.dictionary), pa.binary()).take(pieces.indices).buffers()
    ends = np.frombuffer(offsets, np.int32)[split.offsets.to_numpy()] // kind.itemsize
    return map(np.frombuffer(ids or b"", kind).__getitem__, map(slice, ends[:-1], ends[1:]))


class _Encoder:
    """A tokenizer file and the ids of the words met so far."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _learn(self, word: str) -> bytes:
        found = self.model.tokenize(_byte_letters(word))
        self.known[word] = ids = array(self.kind.char, [token.id for token in found]).tobytes()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        return next(self.encode_all([text]))


class WordEncoder(_Encoder):
    """Encodes with a tokenizer that lower-cases, cuts words by a pattern and drops white space.

    Such a tokenizer gives a text the ids of its words one after the other.
    Plain text is cut at spaces, many texts at once, and each distinct piece is
    cut into words only once.  A word goes straight to the tokenizer's model the
    first time and is looked up from then on; other text goes through the whole
    tokenizer.
    """

    def __init__(self, path: str):
        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.words_in = _compiled(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall

    def _piece(self, piece: str) -> bytes:
        """The ids of text without spaces, which mostly is one word."""
        ids = self.known.get(piece)
        if ids is None:
            words = [piece] if piece.isalpha() else self.words_in(piece)
            ids = b"".join([self.known.get(word) or self._learn(word) for word in words])
        return ids

    def _plain(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of every plain text."""
        if len(self.known) > MOST_KEPT:
            self.known.clear()
        spaced = [LAST_SIGN(r" \g<0>", text.lower().replace("\n", " ")) for text in texts]
        return _from_pieces(spaced, lambda pieces: [self._piece(piece) for piece in pieces.to_numpy(False)], self.kind)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of every text, in order."""
        for some in _groups(texts, lambda text: len(text or "")):
            found = [[np.zeros(0, self.kind)] for _ in some]
            cut = ((ids, plain, part) for ids, text in zip(found, some) for plain, part in parts(text or ""))
            for group in _groups(cut, lambda item: len(item[2])):
                plain_ids = self._plain([part for _, plain, part in group if plain])
                for ids, plain, part in group:
                    ids.append(next(plain_ids) if plain else np.array(_ids(self.tokenizer, part), self.kind))
            yield from map(np.concatenate, found)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


@cache
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _between_words(text: str) -> Iterator[str]:
    """The text in order, cut between two Latin words into parts of about ``PART_CHARS`` characters."""
    start = 0
    while start < len(text):
        cut = BETWEEN_WORDS.search(text, start + PART_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def _marked(text: str) -> str:
    """The text with marks, so that it can be split at every space into pieces that no word spans."""
    return NO_SPACE + SIGN_BEFORE_SPACE(rf" {NO_SPACE}\g<0>", INNER_SPACES(INNER_SPACE, text))


class ByteLevelEncoder(_Encoder):
    """Encodes with a byte-level BPE tokenizer file, each distinct word of plain text once.

    A word keeps the space before it, so texts can be cut before every space
    that does not stand between other white space.  That is done for many texts
    at once, and each distinct piece is cut into words only once.  A word goes
    straight to the tokenizer's model the first time and is looked up from then
    on; pieces that are not plain go through the whole tokenizer.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.words_in = _compiled(BYTE_LEVEL_PATTERN).findall

    def _piece(self, piece: str) -> bytes:
        """The ids of text that spaces only begin, which mostly is one word."""
        ids = self.known.get(piece)
        if ids is None:
            if PLAIN(piece):
                words = [piece] if piece[1:].isalpha() and piece[0] == " " else self.words_in(piece)
                ids = b"".join([self.known.get(word) or self._learn(word) for word in words])
            else:
                ids = array(self.kind.char, _ids(self.tokenizer, piece)).tobytes()
                if len(piece) <= LONGEST_KEPT:
                    self.known[piece] = ids
        return ids

    def _pieces(self, marked: pa.Array) -> list[bytes]:
        pieces = pc.replace_substring(pc.binary_join_element_wise(" ", marked, ""), " " + NO_SPACE, "")
        return [self._piece(piece) for piece in pc.replace_substring(pieces, INNER_SPACE, " ").to_numpy(False)]

    def _parts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of every text."""
        if len(self.known) > MOST_KEPT:
            self.known.clear()
        own_marks = [INNER_SPACE in text or NO_SPACE in text for text in texts]
        marked = ["" if own else _marked(text) for own, text in zip(own_marks, texts)]
        for own, text, ids in zip(own_marks, texts, _from_pieces(marked, self._pieces, self.kind)):
            yield np.array(_ids(self.tokenizer, text), self.kind) if own else ids

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of every text, in order."""
        for some in _groups(texts, lambda text: len(text or "")):
            found = [[np.zeros(0, self.kind)] for _ in some]
            cut = ((ids, part) for ids, text in zip(found, some) for part in _between_words(text or ""))
            for group in _groups(cut, lambda item: len(item[1])):
                for (ids, _), part_ids in zip(group, self._parts([part for _, part in group])):
                    ids.append(part_ids)
            yield from map(np.concatenate, found)


@cache
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)
