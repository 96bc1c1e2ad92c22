"""Tokenizers whose tokens concatenate to the bytes of the input text, so every token maps to a byte range.

Input texts must be prefixed with one space, matching the prefix that SentencePiece models add automatically.
"""

import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from respframe.llm.texts import decode_texts
from respframe.llm.tokenizing import Encoder, WordEncoder, resolve_vocabulary_file

_WORDS_PER_CALL = 4096
# Bytes that byte-level vocabularies map to the same code point. The rest are remapped to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteLevelEncoder(Encoder):
    """Encoder for a byte-level `tokenizers` vocabulary.

    Special token strings are encoded as plain text. `spellings` holds the bytes of each token, indexed by token id.
    """

    def __init__(self, definition: str):
        super().__init__(definition, specials_as_text=True)
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
        )
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        self.spellings = pa.array(
            [
                token.translate(unicode_to_byte).encode("latin-1", "replace")
                for token in tokens
            ]
        )


class PieceEncoder(WordEncoder):
    """Encoder for a SentencePiece model.

    `spellings` holds the bytes of each token, indexed by token id. Unknown and control pieces map to empty bytes.
    """

    def __init__(self, definition: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        token_bytes = [
            self._spelling(token_id) for token_id in range(self._model.get_piece_size())
        ]
        self.spellings = pa.array(token_bytes, pa.binary())
        self._is_spanned = np.zeros(1 << 16, bool)
        self._is_spanned[
            [a << 8 | b for token in token_bytes for a, b in zip(token, token[1:])]
        ] = True
        # Prefix each word with a sentinel character that never merges, to absorb the leading space the model adds.
        self._lead = chr(self._is_spanned.reshape(256, 256)[:0x80].any(axis=1).argmin())
        super().__init__()

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_unknown(token_id) or self._model.is_control(token_id):
            return b""
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: word boundaries where no piece contains the surrounding byte pair."""
        is_boundary = super()._cuts(data)
        inner = np.flatnonzero(is_boundary[1:-1])
        is_boundary[inner + 1] = ~self._is_spanned[
            data[inner].astype(np.uint16) << 8 | data[inner + 1]
        ]
        return is_boundary

    def _encode(
        self, texts: pa.Array, prepare: Callable[[str], str], n_prefix_tokens: int
    ) -> pa.ListArray:
        batches = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            ids = self._model.encode(
                [*map(prepare, decode_texts(texts.slice(start, _WORDS_PER_CALL)))],
                num_threads=1,
            )
            batches.append(
                pc.list_slice(pa.array(ids, batches[0].type), n_prefix_tokens)
            )
        return pa.concat_arrays(batches)

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        return self._encode(
            pieces, lambda word: self._lead + word, len(self._model.encode(self._lead))
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return self._encode(texts, lambda text: text[1:], 0)


SpellingEncoder = ByteLevelEncoder | PieceEncoder


def load_encoder_factory(path: str | os.PathLike) -> Callable[[], SpellingEncoder]:
    """Eagerly read a byte-level `.json` or SentencePiece vocabulary and return an encoder factory to call in tasks."""
    file = resolve_vocabulary_file(path)
    if file.suffix == ".json":
        return partial(ByteLevelEncoder, file.read_text(encoding="utf-8"))
    return partial(PieceEncoder, file.read_bytes())
