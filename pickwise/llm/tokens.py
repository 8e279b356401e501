"""Exact token ids of whole texts, encoded a batch at a time.

The tokenizer splits a text at white space before it does anything else, so a
text's ids are the ids of its words in order. Each batch is split into words,
each distinct word is encoded once per worker process, and the ids are put
together with numpy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pickwise.llm.workers import per_process

VOCABULARY = "word_bpe_49k.json"
SLICE_BYTES = 2 << 20

# Texts with such characters are encoded as they are: lower-casing a letter may change how it
# composes with the mark after it, and "<|" may begin a special token.
_UNUSUAL = r"[^\x00-\x{2ff}\x{2000}-\x{206f}]|<\|"
# A word's closing punctuation is a piece of its own, so it may stand apart.
_CLOSING = r"([a-z])([!-/:-@\[-`{-~]+)( |$)"


def tokenizer_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the default vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes batches of texts with a vocabulary that marks word ends and never joins words.

    The cache of encoded words is emptied when it holds over ``max_words``.
    """

    def __init__(self, path: str, max_words: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # For words of lower-case Latin letters alone, normalising and splitting change nothing.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.seen: dict[str, bytes] = {}
        self.max_words = max_words

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w.isalpha() and w.islower() and max(w) < "Ā" and w not in "ªº"]
        if plain:
            runs = [" ".join(plain[i : i + 200]) for i in range(0, len(plain), 200)]
            coded = self.letters.encode_batch_fast(runs, add_special_tokens=False)
            ids = np.concatenate([np.array(run.ids, "<u4") for run in coded])
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            if len(ends) != len(plain):
                raise ValueError("the vocabulary does not mark word ends")
            whole = ids.tobytes()
            self.seen.update(zip(plain, [whole[a:b] for a, b in zip([0, *ends], ends)]))
        rest = [w for w in words if w not in self.seen]
        for word, coded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.seen[word] = np.array(coded.ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ends): the ids of all texts in one uint32 array, and where in it each text's ids end.

        Null counts as empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        unusual = pc.match_substring_regex(texts, _UNUSUAL)
        spaced = pc.replace_substring(pc.ascii_lower(texts), "\n", " ")
        texts = pc.if_else(unusual, texts, pc.replace_substring_regex(spaced, _CLOSING, r"\1 \2\3"))
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.seen) > self.max_words:
            self.seen = {}
        new = [w for w in distinct if w not in self.seen]
        if new:
            self._learn(new)
        parts = [self.seen[w] for w in distinct]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) >> 2
        pool = np.frombuffer(b"".join(parts), "<u4")
        index = coded.indices.to_numpy(zero_copy_only=False)
        size = sizes[index]
        ends = np.concatenate([[0], np.cumsum(size)])
        shift = (np.cumsum(sizes) - sizes)[index] - ends[:-1]
        ids = pool[np.repeat(shift, size) + np.arange(ends[-1])]
        return ids, ends[words.offsets.to_numpy()[1:] - words.offsets[0].as_py()]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """A batch in runs of rows of about ``limit`` bytes of text, so that memory stays bounded."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield texts.take(pa.array(np.arange(begin, end)))  # a copy: some Arrow functions misread a slice
            pa.default_memory_pool().release_unused()


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process."""
    return per_process("word encoder", path, lambda: WordEncoder(path))


def token_count(text: Column | str, path: str | None = None) -> Column:
    """The number of tokens of a text; null counts as empty."""
    path = tokenizer_path(path)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(path)
        for batch in batches:
            for part in slices(batch):
                yield pa.array(np.diff(encoder.encode(part)[1], prepend=0), pa.int64())

    return count(text)


def token_pieces(text: Column | str, length: int, path: str | None = None, end_id: int = 0) -> Column:
    """A text's ids and a closing ``end_id``, cut into pieces of ``length`` ids; the last may be shorter.

    Each piece has ``piece`` (its number, from 0), ``start`` (ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers).
    """
    path = tokenizer_path(path)

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(path)
        for batch in batches:
            for part in slices(batch):
                yield _pieces(*encoder.encode(part), length, end_id)

    return cut(text)


def _pieces(ids: np.ndarray, ends: np.ndarray, length: int, end_id: int) -> pa.Array:
    ids = np.insert(ids, ends, end_id).astype("<u4")
    sizes = np.diff(ends, prepend=0) + 1
    begins = np.cumsum(sizes) - sizes
    pieces = -(-sizes // length)
    last = np.concatenate([[0], np.cumsum(pieces)])
    piece = np.arange(last[-1]) - np.repeat(last[:-1], pieces)
    start = piece * length
    cuts = np.concatenate([np.repeat(begins, pieces) + start, [len(ids)]])
    data = pa.Array.from_buffers(
        pa.binary(), len(piece), [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(ids)]
    )
    columns = [pa.array(piece, pa.int32()), pa.array(start), pa.array(np.diff(cuts)), data]
    rows = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"])
    return pa.ListArray.from_arrays(pa.array(last, pa.int32()), rows)
