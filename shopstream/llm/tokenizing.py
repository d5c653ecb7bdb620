"""Token ids of whole texts, with a cache of words that each Python worker keeps."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words a worker remembers; some 200 MB of memory.
CACHED_WORDS = 1_000_000
#: Longer words, such as whole sentences without spaces, seldom come again and are not remembered.
CACHED_LENGTH = 100
#: Bytes of text that are cut into words at once; a longer text is cut alone.
TEXT_BYTES = 4_000_000
#: For each byte: is it an ASCII letter, ASCII white space, an ASCII character but no letter?
LETTER, WHITE, OTHER = (np.array([b < 128 and test(chr(b)) for b in range(256)]) for test in (
    str.isalpha, " \t\n\v\f\r".__contains__, lambda c: not c.isalpha()))
#: White space beyond ASCII before a space.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] "
#: A word of Latin letters after a space, and how vocabularies spell its bytes.
PLAIN = re.compile("[ ][A-Za-zªµºÀ-ÖØ-öø-ÿ]+").fullmatch
SPELLING = {i: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(i))[0][0]
            for i in range(256) if chr(i) == " " or chr(i).isalpha()}
#: What vocabularies may hold of such a word.
PLAIN_FORMS = (lambda word: word.translate(SPELLING), lambda word: word[1:].lower().translate(SPELLING))


class WordCachingEncoder:
    """Encodes texts with a tokenizer that never joins two words into one token.

    A text is cut before every space that follows no white space, and where a run
    of ASCII letters ends.  Arrow numbers the words of many texts, so that each
    different one is looked up once, and only words not met lately are given to the
    tokenizer.  Texts with white space beyond ASCII before a space are encoded as a
    whole, since such a run may form tokens of its own, and so are texts that may
    hold the name of a special token, which becomes that token.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: What all names of special tokens begin with, up to the first letter.
        self.special = re.match(r"\W*", os.path.commonprefix(names))[0] if names else None
        #: Texts that hold this are encoded as a whole.
        self.joined = WIDE_SPACE if self.special is None else f"{WIDE_SPACE}|{re.escape(self.special)}"
        self.model = self.tokenizer.model
        self.plain_form = next((form for form in PLAIN_FORMS if all(
            self._encode([w])[0] == self._plain(form(w)) for w in (" the", " Probing", " QXZ", " aPart", " Été"))), None)
        self.cached_words = cached_words
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def _plain(self, form: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(form)]).tobytes()

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _look_up(self, words: list[str]) -> list[bytes]:
        """Ids of each word; all words differ."""
        if len(self.known) > self.cached_words // 2:
            self.known, self.older = {}, self.known
        found, rest = list(map(self.known.get, words)), []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            w = words[i]
            ids = self.older.get(w)
            if ids is None and self.plain_form and PLAIN(w):
                # Letters need none of the steps before the model.
                ids = self._plain(self.plain_form(w))
            if ids is None:
                rest.append(i)
            else:
                found[i] = self.known[w] = ids
        for i, ids in zip(rest, self._encode([words[i] for i in rest]), strict=True):
            found[i] = ids
            if len(words[i]) <= CACHED_LENGTH:
                self.known[words[i]] = ids
        return found

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text is an empty one."""
        texts = pc.fill_null(pa.array(texts, pa.large_string()), "")
        joined = pc.match_substring_regex(texts, self.joined)
        words, ends = _cut(pc.if_else(joined, "", texts) if joined.true_count else texts)
        numbered = words.dictionary_encode()
        ids = pa.array(self._look_up(numbered.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        _, offsets, data = ids.take(numbered.indices).buffers()
        at = np.frombuffer(offsets, np.int64)[ends].tolist()
        data = memoryview(data or b"")
        out = [data[a:b].tobytes() for a, b in zip(at, at[1:])]
        whole = np.flatnonzero(joined.to_numpy(zero_copy_only=False)).tolist()
        for i, ids in zip(whole, self._encode([texts[i].as_py() for i in whole]), strict=True):
            out[i] = ids
        return out


def _cut(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The words of all texts in order, and how many come before each text and in all."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    starts[1:-1] = (after == ord(" ")) & ~WHITE[before] | LETTER[before] & OTHER[after]
    starts[offsets - offsets[0]] = True
    starts = np.flatnonzero(starts)
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return words, np.searchsorted(starts, offsets - offsets[0])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordCachingEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    return WordCachingEncoder(path)


def encoded_texts(batch: pa.RecordBatch, text: str, path: str, size: int = TEXT_BYTES) -> Iterator[tuple[int, bytes]]:
    """(row number, ids) of every text of the batch; a null text is an empty one."""
    column = batch.column(text)
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield from enumerate(encoder(path).encode(column.slice(start, stop - start)), start)
        start = stop
