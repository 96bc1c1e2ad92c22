"""Encode texts to token ids inside Spark tasks, using a `tokenizers` vocabulary file.

Most tokenizers never merge across whitespace, and words repeat often. Texts are therefore split at word boundaries,
and each worker caches the token ids of words in Arrow arrays. Only cache misses go through the tokenizer.
"""

import hashlib
import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

ENCODED_BYTES = 8 << 20
_MAX_FILE_BYTES = 64 << 20
_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_BATCH = 512
# A mix of whitespace, punctuation and scripts, used to check that per-word encoding matches whole-text encoding.
_PROBE_TEXT = " A  word,\tit's (one).\r\n\n  e.g. 12,345.6 x,y İΣ é \u0301é, no\u00a0 break\u2003 \n漢字。 end... "


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask that is true where whitespace begins and at a full stop or comma following an ASCII letter."""
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 4)
    # Every multi-byte whitespace character has one of these as its second-to-last byte.
    for marker in (0x80, 0x81, 0x9A, 0xC2):
        is_space[1:] |= (data[:-1] == marker) & (data[1:] >= 0x80)
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & (data[1:] <= 0x20) & ~is_space[:-1]
        | is_punctuation[1:] & is_letter[:-1]
    )
    return is_boundary


class WordEncoder(ABC):
    """Encodes binary texts word by word, falling back to whole-text encoding if the two differ on a probe text."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([_PROBE_TEXT.encode()])
        self._by_word = self._encode_by_word(probe).equals(self._encode_whole(probe))

    @abstractmethod
    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoded as if it appeared in the middle of a text."""

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return self._encode_each(texts)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return _word_boundary_mask(data)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_each(new_words)])
        # Frequent words are cached early, so a full cache needs no eviction.
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        data = b"".join(texts.to_pylist())
        text_bounds = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
        is_boundary = self._cuts(np.frombuffer(data, np.uint8))
        is_boundary[text_bounds] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        dict_encoded = words.dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(offsets, text_bounds)),
            token_ids.values,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Chunks of about `ENCODED_BYTES` balance speed and memory."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )


class Encoder(WordEncoder):
    """Encodes binary texts without adding special tokens. Invalid UTF-8 is decoded as replacement characters."""

    def __init__(self, definition: str, specials_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        super().__init__()

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        ids, lengths = [np.empty(0, np.uint32)], [[0]]
        for start in range(0, len(pieces), _WORDS_PER_BATCH):
            batch = [
                piece.decode(errors="replace")
                for piece in pieces.slice(start, _WORDS_PER_BATCH).to_pylist()
            ]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return pa.ListArray.from_arrays(
            np.cumsum(np.concatenate(lengths)).astype(np.int32), np.concatenate(ids)
        )


def resolve_vocabulary_file(path: str | os.PathLike) -> Path:
    """Resolve a vocabulary file and check it is small enough to broadcast. Bare names resolve under `TOKENIZER_DIR`."""
    file = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to send to every executor")
    return file


class TokenizerFile:
    """A vocabulary file, read once on the driver. Bare file names resolve under `TOKENIZER_DIR`."""

    def __init__(self, path: str | os.PathLike):
        file = resolve_vocabulary_file(path)
        self.definition = file.read_text(encoding="utf-8")
        self.version = (
            f"{file.stem}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def ship(self, spark: SparkSession) -> Callable[[pa.Array], pa.ListArray]:
        """Broadcast the vocabulary and return a function that calls `Encoder.encode` inside tasks.

        Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
        """
        broadcast_state = spark.sparkContext.broadcast({"definition": self.definition})

        def encode(texts: pa.Array) -> pa.ListArray:
            state = broadcast_state.value
            if "encoder" not in state:
                state["encoder"] = Encoder(state["definition"])
            return state["encoder"].encode(texts)

        return encode
