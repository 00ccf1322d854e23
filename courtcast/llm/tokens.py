"""Token ids of whole texts, inside tasks."""

import string
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from courtcast.llm.batches import split_words

# Room for some two million words with their ids.
RECENT_BYTES = 64 << 20

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&()*+,-./:;?'
_PROBE_TEXT = "  The naïve ÉLAN, isn't it?!\n\n\tStraße 42b (x=1) e\u0301 東京 <|endoftext|> end. "


class LruWordCache:
    """``compute`` for an array of words, with the last used ``RECENT_BYTES`` of them remembered.

    Arrow holds a word in a fifth of the bytes that a dict needs. Words that fall out of use make
    room, so a corpus may change its language or topic on the way.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute
        self._known = self._computed(pa.array([], pa.string()))

    def __call__(self, words: pa.Array) -> pa.BinaryArray:
        encoded = words.cast(pa.string()).dictionary_encode()
        places = pc.index_in(self._known["word"], encoded.dictionary)
        found = places.drop_null().to_numpy()
        missed = np.delete(np.arange(len(encoded.dictionary)), found)
        new = self._computed(encoded.dictionary.take(missed))
        used = pa.concat_tables(
            [self._known.filter(places.is_valid()), new]
        ).combine_chunks()
        known = pa.concat_tables([used, self._known.filter(places.is_null())])
        self._known = known[
            : len(known) * RECENT_BYTES // max(known.nbytes, RECENT_BYTES)
        ]
        row_of = np.argsort(np.append(found, missed))
        return used["ids"].combine_chunks().take(row_of[encoded.indices.to_numpy()])

    def _computed(self, words: pa.Array) -> pa.Table:
        ids = list(map(self._compute, words.to_numpy(zero_copy_only=False)))
        return pa.table({"word": words, "ids": pa.array(ids, pa.binary())})


class Encoder:
    """Gives the ids that a ``tokenizers`` tokenizer gives, without its special tokens.

    A BPE model with word ends encodes a word alike wherever it stands. Each distinct word is then
    encoded once, which is over ten times faster. Any other tokenizer gets the whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype(np.uint16 if self.n_ids <= 1 << 16 else np.uint32)
        self._model = tokenizer.model
        self._stems, self._rests = LruWordCache(self._stem_ids), LruWordCache(
            self._text_ids
        )
        self.is_wordwise = bool(getattr(self._model, "end_of_word_suffix", None))
        if self.is_wordwise:
            self._spelling = {
                ord(letter): self._as_model_sees(letter) for letter in _LETTERS
            }
            self._is_caseless = self._stem_ids(_LETTERS) == self._stem_ids(
                _LETTERS.lower()
            )
            probe = pa.array([_PROBE_TEXT])
            self.is_wordwise = np.array_equal(
                self._by_word(probe)[0], self._whole(probe)[0]
            )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text's followed by ``end_id``, and their offsets."""
        ids, offsets = self._by_word(texts) if self.is_wordwise else self._whole(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._unpack(
            pa.array(map(self._text_ids, texts.to_pylist()), pa.binary())
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        stems, rests = _split_trailing_punctuation(words.distinct)
        stems = pc.utf8_lower(stems) if self._is_caseless else stems
        encoded = pc.binary_join_element_wise(
            self._stems(stems), self._rests(rests), b""
        )
        ids, word_offsets = self._unpack(encoded.take(words.codes))
        return ids, word_offsets[words.offsets]

    def _stem_ids(self, stem: str) -> bytes:
        """Plain letters go straight to the model: preparing them would cost twice as much."""
        tokens = self._model.tokenize(stem.translate(self._spelling))
        return self._pack([token.id for token in tokens])

    def _text_ids(self, text: str) -> bytes:
        return self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _as_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return splitter.pre_tokenize_str(letter)[0][0] if splitter else letter

    def _pack(self, ids: Sequence[int]) -> bytes:
        return array(self.id_type.char, ids).tobytes()

    def _unpack(self, packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        _, offsets, data = packed.buffers()
        offsets = (
            np.frombuffer(offsets, np.int32, len(packed) + 1) // self.id_type.itemsize
        )
        return np.frombuffer(data, self.id_type, offsets[-1]), offsets


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each word as a stem of plain letters and its closing marks, or else as no stem and itself."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    marks = pc.utf8_ltrim(words, _LETTERS)
    is_plain = pc.equal(pc.ascii_rtrim(marks, _PUNCTUATION), "")
    return pc.if_else(is_plain, stems, ""), pc.if_else(is_plain, marks, words)
