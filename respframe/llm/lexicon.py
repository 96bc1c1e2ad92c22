"""Fuzzy matching of lexicon terms in text.

Each distinct word's Levenshtein automaton, whose state is a position in the word and an edit count, is intersected
with the lexicon trie. Only state pairs reachable in both are visited, and the traversal is vectorized across words.
Words are represented as arrays of 16-bit code units or, equivalently, as UTF-16 bytes.

Edits near the root are expensive because the trie's fan-out is highest there, so words are searched in both directions
(Mihov and Schulz, 2004): forward with at most one edit in a term's prefix, and backward for two edits in the prefix.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from respframe.llm.texts import CHUNK_BYTES, concat_ranges

WORD_ENCODING = "UTF-16LE"
MAX_EDITS = 2
LETTERS_PER_EDIT = 4
# Leetspeak characters and the letters they replace. These substitutions do not count toward the edit distance.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

_WINDOW_PATTERN = re.compile(rf"(?s).{{1,{CHUNK_BYTES}}}\S*")
_WORD_BATCH_SIZE = 4096
_LONG_WALK_THRESHOLD = 32
_END, _FOREIGN = 0, 1
_FORWARD_ROOT = 1
_BACKWARD_ROOT = 2
_FIRST_CHILD = 3


def _normalize_letter(character: str) -> int:
    is_letter = (
        unicodedata.category(character)[0] in "LMN" or character in LEET_SUBSTITUTIONS
    )
    return ord(character.lower()[0]) if is_letter else 0


_LETTER_TABLE = np.array(
    [_normalize_letter(chr(code)) for code in range(1 << 16)], np.uint16
)


class WordOccurrences(NamedTuple):
    """Occurrence `i` is the word `distinct[index[i]]`, at code point `start[i]` of text `row[i]`."""

    distinct: pa.Array
    index: np.ndarray
    row: np.ndarray
    start: np.ndarray


def split_words(texts: Sequence[str]) -> Iterator[WordOccurrences]:
    """Tokenize texts into lowercase runs of letters, digits and leetspeak, one bounded-size window at a time."""
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    text_starts = np.cumsum(lengths) - lengths
    for window in _WINDOW_PATTERN.finditer("\n".join(texts)):
        letters = _LETTER_TABLE.take(
            np.frombuffer(window[0].encode("UTF-32LE"), np.uint32), mode="clip"
        )
        in_word = letters > 0
        starts, stops = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        offsets = 2 * np.r_[0, np.cumsum(stops - starts)].astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters[in_word])]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(starts), buffers
        ).dictionary_encode()
        starts = starts + window.start()
        row = np.searchsorted(text_starts, starts, "right") - 1
        yield WordOccurrences(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            row,
            starts - text_starts[row],
        )


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance: one edit per `LETTERS_PER_EDIT` letters, capped at `MAX_EDITS`."""
    return min(MAX_EDITS, len(term) // LETTERS_PER_EDIT)


def _search_directions(term: str) -> Iterator[tuple[int, str, np.ndarray]]:
    """Yield the root node, letters and edit budget by depth for each search direction the term requires."""
    depths = np.arange(len(term) + 1)
    max_edits = allowed_edits(term)
    yield _FORWARD_ROOT, term, np.minimum(depths // LETTERS_PER_EDIT + 1, max_edits)
    if max_edits > 1:
        # A transposition that starts in the prefix can extend one letter past it.
        yield _BACKWARD_ROOT, term[::-1], np.where(
            depths >= len(term) - LETTERS_PER_EDIT - 1, max_edits, 0
        )


class Trie:
    """Trie of distinct lowercase terms, each matching any word within its `allowed_edits`. Node 0 is the dead state."""

    def __init__(self, terms: Sequence[str]):
        alphabet = {
            letter: code
            for code, letter in enumerate(sorted(set("".join(terms))), _FOREIGN + 1)
        }
        aliases = {
            symbol: alphabet[letter]
            for symbol, letter in LEET_SUBSTITUTIONS.items()
            if letter in alphabet
        }
        self._codes = np.full(1 << 16, _FOREIGN, np.int32)
        for letter, code in (alphabet | aliases).items():
            self._codes[ord(letter)] = code

        edges: dict[tuple[int, int], int] = {}
        n_nodes = _FIRST_CHILD + 2 * sum(map(len, terms))
        self._term = np.full(n_nodes, -1)
        self._spare = np.zeros(n_nodes, np.int8)
        self._allowed = np.array([*map(allowed_edits, terms), -1])
        for term_id, term in reversed(list(enumerate(terms))):
            for root, letters, edit_budget in _search_directions(term):
                path = [root]
                for letter in letters:
                    path.append(
                        edges.setdefault(
                            (path[-1], self._codes[ord(letter)]),
                            _FIRST_CHILD + len(edges),
                        )
                    )
                self._term[path[-1]] = term_id
                self._spare[path] = np.maximum(self._spare[path], edit_budget)

        self._next = np.zeros((_FIRST_CHILD + len(edges), len(alphabet) + 2), np.int32)
        for edge, child in edges.items():
            self._next[edge] = child
        self._children, self._n_children = self._next[self._next > 0], np.count_nonzero(
            self._next, axis=1
        )
        self._first_child = np.cumsum(self._n_children) - self._n_children

    def _step(
        self, symbols: np.ndarray, pos: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        node = self._next[node, symbols[pos]]
        active = np.flatnonzero(node)
        return pos[active] + 1, node[active]

    def _read_on(
        self, symbols: np.ndarray, pos: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given states and all states reachable from them without an edit."""
        states = [(pos, node)]
        while len(pos) and len(states) <= _LONG_WALK_THRESHOLD:
            pos, node = self._step(symbols, pos, node)
            states.append((pos, node))
        if not len(pos):
            return tuple(map(np.concatenate, zip(*states)))

        # Traversals overlap on long repetitive terms like 'hahaha...', so stop each one at another's start state.
        n_nodes = len(self._next)
        start_keys = np.unique(pos * n_nodes + node)
        pos, node = np.divmod(start_keys, n_nodes)
        while len(pos):
            pos, node = self._step(symbols, pos, node)
            state_keys = pos * n_nodes + node
            is_new = (
                start_keys.take(np.searchsorted(start_keys, state_keys), mode="clip")
                != state_keys
            )
            pos, node = pos[is_new], node[is_new]
            states.append((pos, node))
        return np.divmod(
            np.unique(np.concatenate([pos * n_nodes + node for pos, node in states])),
            n_nodes,
        )

    def _edit(
        self, symbols: np.ndarray, pos: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the states reachable by one deletion, substitution, insertion or transposition."""
        fanout = self._n_children[node]
        from_pos = np.repeat(pos, fanout)
        child = self._children[concat_ranges(self._first_child[node], fanout)]
        can_substitute = symbols[from_pos] != _END
        can_insert = symbols[pos] != _END
        transposed = self._next[self._next[node, symbols[pos + 1]], symbols[pos]]
        return (
            np.concatenate(
                [
                    from_pos,
                    from_pos[can_substitute] + 1,
                    pos[can_insert] + 1,
                    pos[transposed > 0] + 2,
                ]
            ),
            np.concatenate(
                [
                    child,
                    child[can_substitute],
                    node[can_insert],
                    transposed[transposed > 0],
                ]
            ),
        )

    def _match_some(self, words: pa.Array) -> np.ndarray:
        lengths = pc.binary_length(words).to_numpy() // 2
        codes = self._codes[np.frombuffer(b"".join(words.to_pylist()), np.uint16)]
        # The symbol buffer holds all words, followed by a reversed copy for the backward search.
        word_ids, lengths, codes = (
            np.r_[part, part[::-1]] for part in (np.arange(len(words)), lengths, codes)
        )
        word_id_by_pos = np.repeat(word_ids, lengths + 1)
        starts = np.cumsum(lengths + 1) - lengths - 1
        symbols = np.full(len(word_id_by_pos) + 1, _END, np.int32)
        symbols[concat_ranges(starts, lengths)] = codes
        pos = starts
        node = np.repeat(np.int32([_FORWARD_ROOT, _BACKWARD_ROOT]), len(words))
        matches = []
        for edits in range(MAX_EDITS + 1):
            pos, node = self._read_on(symbols, pos, node)
            at_word_end = np.flatnonzero(symbols[pos] == _END)
            word = word_id_by_pos[pos[at_word_end]]
            term = self._term[node[at_word_end]]
            matches.append(
                np.stack([word, term, np.full(len(word), edits)])[
                    :, self._allowed[term] >= edits
                ]
            )
            can_edit = self._spare[node] > edits
            pos, node = self._edit(symbols, pos[can_edit], node[can_edit])
        matches = np.concatenate(matches, axis=1)
        return matches[
            :,
            np.unique(matches[0] * len(self._allowed) + matches[1], return_index=True)[
                1
            ],
        ]

    def match(self, words: pa.Array) -> np.ndarray:
        """Return a (3, n) array with one column per match: word index, term index and minimum edit distance."""
        matches = [np.empty((3, 0), np.int64)]
        for offset in range(0, len(words), _WORD_BATCH_SIZE):
            matches.append(
                self._match_some(words.slice(offset, _WORD_BATCH_SIZE))
                + [[offset], [0], [0]]
            )
        return np.concatenate(matches, axis=1)
