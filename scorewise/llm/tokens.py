"""Token ids of whole texts, encoding every distinct word about once per Python worker."""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words a worker remembers before it starts afresh; bounds its memory, not its results.
REMEMBERED_WORDS = 400_000
#: Words given to the tokenizer at a time: what it returns takes about a kilobyte a word.
WORDS_AT_ONCE = 10_000
#: Rows of texts encoded at a time hold about so many bytes; a single longer text is taken whole.
SLICE_BYTES = 4 << 20
PROBE = "Don't STOP: it's 42 über-cafés, they'll say (Naïve)... e.g. x2y\tend!\n\nÉté?! «it''s», <|endoftext|>"
#: Letters that no following letter changes: ASCII and the composed Latin ones, but for U+0130, whose lower case is a letter and a mark.
LATIN = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}"
#: Marks at the end of a word, which tokenizers take apart from the letter or digit before them.
MARKS = "".join(c for c in string.punctuation if c != "'")


class _Letters(dict):
    """How the tokenizer writes each letter before it joins letters to tokens; filled as letters occur."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        lower = self.tokenizer.normalizer.normalize_str(chr(code))
        self[code] = "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(lower))
        return self[code]


class WordEncoder:
    """Encodes texts word by word, with the ids that encoding them whole would give.

    For tokenizers that drop white space, never join across it, ignore case, and take runs of letters apart from the
    marks that follow; any other is refused. Special tokens written out in a text get their own ids, as is the tokenizers' default.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Never matches if there are no special tokens.
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "$."
        self.id_type = np.uint16 if self.tokenizer.get_vocab_size() < 1 << 16 else np.uint32
        self.letters = _Letters(self.tokenizer)
        self._forget()
        whole = self.tokenizer.encode(PROBE, add_special_tokens=False).ids
        if self.encode(pa.array([PROBE]), 0)[0][:-1].tolist() != whole:
            raise ValueError(f"{path} does not encode words independently of each other")

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.pool = np.zeros(0, self.id_type)

    def _numbers(self, parts: pa.Array) -> np.ndarray:
        """The place in the pool of each word part, encoding those not seen before."""
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = pc.filter(coded.dictionary, pa.array([x not in self.known for x in distinct], pa.bool_()))
        plain = pc.match_substring_regex(new, f"^[{LATIN}]+$")
        words, others = new.filter(plain).to_pylist(), new.filter(pc.invert(plain)).to_pylist()
        ids: list[int] = []
        sizes: list[int] = []
        for tokens in map(self.tokenizer.model.tokenize, [w.translate(self.letters) for w in words]):
            sizes.append(len(tokens))
            ids += [t.id for t in tokens]
        for at in range(0, len(others), WORDS_AT_ONCE):
            for encoded in self.tokenizer.encode_batch_fast(others[at:at + WORDS_AT_ONCE], add_special_tokens=False):
                sizes.append(len(encoded.ids))
                ids += encoded.ids
        self.known.update(zip(words + others, range(len(self.known), len(self.known) + len(sizes)), strict=True))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.array(sizes, np.int64))])
        self.pool = np.concatenate([self.pool, np.array(ids, self.id_type)])
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        return number[coded.indices.to_numpy(zero_copy_only=False)] if distinct else np.zeros(0, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by `end_id`, and the n+1 bounds of the texts. Null is empty."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = lists.flatten().dictionary_encode()
        if len(self.known) + 2 * len(words.dictionary) > REMEMBERED_WORDS:
            self._forget()
        local, at = self._word_ids(words.dictionary)
        per_text = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        word = words.indices.to_numpy(zero_copy_only=False)
        length = np.diff(at)[word]
        before = np.concatenate([[0], np.cumsum(length)])
        bounds = before[np.concatenate([[0], np.cumsum(per_text)])]
        flat = local[np.repeat(at[word] - before[:-1], length) + np.arange(before[-1])]
        return np.insert(flat, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words one after another, and the n+1 bounds of the words."""
        if not len(words):
            return self.pool[:0], np.zeros(1, np.int64)
        stems = pc.ascii_rtrim(words, MARKS)
        special = pc.match_substring_regex(words, self.special)
        split = pc.and_not(pc.match_substring_regex(stems, f"[0-9{LATIN}]$"), special)
        stem_bytes = pc.if_else(split, pc.binary_length(stems), pc.binary_length(words)).to_numpy(zero_copy_only=False)
        offsets = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1]
        cuts = np.append(np.column_stack([offsets[:-1], offsets[:-1] + stem_bytes]).ravel(), offsets[-1]).astype(np.int32)
        parts = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), words.buffers()[2])
        lower = pc.and_not(pc.string_is_ascii(parts), pa.array(np.repeat(special.to_numpy(zero_copy_only=False), 2)))
        number = self._numbers(pc.if_else(lower, pc.ascii_lower(parts), parts))
        length = np.diff(self.starts)[number]
        before = np.concatenate([[0], np.cumsum(length)])
        return self.pool[np.repeat(self.starts[number] - before[:-1], length) + np.arange(before[-1])], before[::2]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return WordEncoder(path)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES):
    """Parts of a batch whose texts hold about `most` bytes. Memory that Arrow keeps from earlier parts is given back before each."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        until = int(np.searchsorted(size, (size[at - 1] if at else 0) + most, side="right"))
        pa.default_memory_pool().release_unused()
        yield batch.slice(at, max(1, until - at))
        at = max(at + 1, until)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
