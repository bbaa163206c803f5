"""Executor-side tokenization of text batches into little-endian uint32 token IDs."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from parceltide.llm.text import (
    NON_WHITESPACE,
    binary_array,
    buffers,
    build_byte_class_table,
    find_words,
    to_bounds,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 1 << 25
_WORDS_PER_CALL = 512
# Plain words contain only ASCII and Latin-1 letters. UTF-8 encodes the latter as 0xC3 plus a continuation byte.
_PLAIN_LETTERS = [
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
]
_LATIN_CONTINUATION_BYTE = r"[\x80-\x96\x98-\xb6\xb8-\xbf]"
_PLAIN_WORD = rf"^(?:[A-Za-z]|\xc3{_LATIN_CONTINUATION_BYTE})+$"
_LETTER, _LETTER_TAIL, _MARK = 1, 2, 3
_BYTE_CLASSES = np.frombuffer(
    build_byte_class_table(rb"[A-Za-z]", _LATIN_CONTINUATION_BYTE.encode(), rb"[.,]"),
    np.uint8,
)
# Byte-level vocabularies map printable bytes to themselves and all others to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 0x100 + np.arange(len(_NON_PRINTABLE_BYTES))


class TextEncoder:
    """Encodes each text with a single tokenizer call. Compatible with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the bounds of each text."""
        ids_per_text = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), ID_TYPE), to_bounds(
            [len(ids) for ids in ids_per_text]
        )


class _PlainWordEncoder:
    """Passes plain words directly to the tokenizer's model. Normalizing and pre-tokenizing would triple the cost."""

    def __init__(self, tokenizer: Tokenizer, word_suffix: str):
        self.bare = Tokenizer(tokenizer.model)
        self.bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(
            chr(_BYTE_TO_UNICODE[ord(" ")])
        )
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_word[
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(word_suffix)
            ]
        ] = True

    def encode(self, words: list[str]) -> pa.Array:
        lowercase_bytes = np.frombuffer(" ".join(words).lower().encode(), np.uint8)
        byte_level_text = (
            _BYTE_TO_UNICODE[lowercase_bytes].tobytes().decode("utf-16-le")
        )
        ids = np.array(
            self.bare.encode_batch_fast([byte_level_text], add_special_tokens=False)[
                0
            ].ids,
            ID_TYPE,
        )
        return binary_array(ids, np.append(0, np.flatnonzero(self.ends_word[ids]) + 1))


class WordEncoder(TextEncoder):
    """Caches token IDs per distinct word, which is several times faster than encoding whole texts.

    Only valid for tokenizers that discard whitespace and never merge across it or between a letter
    and a following period or comma.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.known = pa.record_batch(
            dict.fromkeys(["word", "ids"], pa.array([], pa.binary()))
        )
        word_suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        fast_path = (
            word_suffix and _PlainWordEncoder(self.tokenizer, word_suffix).encode
        )
        samples = [*_PLAIN_LETTERS, "".join(_PLAIN_LETTERS)]
        self._encode_plain = (
            fast_path
            if fast_path and fast_path(samples) == self._encode_any(samples)
            else self._encode_any
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the bounds of each text."""
        words, bounds = _pre_tokenize(texts)
        dict_array = words.dictionary_encode()
        if self.known.nbytes > _MAX_CACHE_BYTES:
            self.known = self.known[:0]
        cache_hits = self.known.filter(
            pc.is_in(self.known["word"], dict_array.dictionary)
        )
        new_entries = self._learn(
            dict_array.dictionary.filter(
                pc.invert(pc.is_in(dict_array.dictionary, cache_hits["word"]))
            )
        )
        self.known, word_lookup = (
            pa.concat_batches([cached, *new_entries])
            for cached in (self.known, cache_hits)
        )
        data, offsets = buffers(
            word_lookup["ids"]
            .take(pc.index_in(dict_array.dictionary, word_lookup["word"]))
            .take(dict_array.indices)
        )
        return data.view(ID_TYPE), offsets[bounds] // ID_TYPE.itemsize

    def _learn(self, uncached_words: pa.Array) -> list[pa.RecordBatch]:
        is_plain = pc.match_substring_regex(uncached_words, _PLAIN_WORD)
        new_entries = []
        for mask, encode in (
            (is_plain, self._encode_plain),
            (pc.invert(is_plain), self._encode_any),
        ):
            for batch in pa.table({"word": uncached_words.filter(mask)}).to_batches(
                _WORDS_PER_CALL
            ):
                words = (
                    b" ".join(batch["word"].to_numpy(zero_copy_only=False))
                    .decode(errors="replace")
                    .split(" ")
                )
                new_entries.append(batch.append_column("ids", encode(words)))
        return new_entries

    def _encode_any(self, words: list[str]) -> pa.Array:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return binary_array(
            np.array(encoding.ids, ID_TYPE),
            np.searchsorted(encoding.word_ids, range(len(words) + 1)),
        )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words and the bounds of each text, splitting off a trailing period or comma after a letter."""
    words = find_words(texts, NON_WHITESPACE, lower=False)
    punctuated_idx = np.flatnonzero(_BYTE_CLASSES[words.data[words.ends - 1]] == _MARK)
    prev_class = _BYTE_CLASSES[words.data[words.ends[punctuated_idx] - 2]]
    lead_byte = words.data[words.ends[punctuated_idx] - 3]
    insert_idx = (
        punctuated_idx[
            (prev_class == _LETTER)
            | ((prev_class == _LETTER_TAIL) & (lead_byte == 0xC3))
        ]
        + 1
    )
    word_offsets = to_bounds(words.ends - words.starts)
    offsets = np.insert(word_offsets, insert_idx, word_offsets[insert_idx] - 1)
    content = np.frombuffer(
        words.data.tobytes().translate(None, b" \t\n\v\f\r"), np.uint8
    )
    return binary_array(content, offsets), np.searchsorted(
        offsets, word_offsets[words.bounds]
    )
