"""Tokenizer files, and encoding with them one word at a time.

A word is a run of white space with the other characters that follow it. A BPE tokenizer whose own
splitting never looks across such a boundary gives a word the same ids wherever it stands.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tablefeed.llm.arrays import binary_array, byte_buffers

PROBE_TEXT = "One word,  two\n\n lines'll 12 \tend. "
WORDS_PER_CALL = 512
TOKEN_ID = attrgetter("id")
# Plain words have only Latin, Greek and Cyrillic letters, between one of these heads and one of these tails.
ALPHABETS = map(chr, [*range(0x180), *range(0x391, 0x3CF), *range(0x400, 0x460)])
LETTERS = "".join(
    letter for letter in ALPHABETS if letter.isalpha() and len(letter.lower()) == 1
)
WORD_PREFIXES = ("", "\n")
WORD_SUFFIXES = ("", ".", ",", "!", "?", ";", ":")
PLAIN_WORD = re.compile(f"(\n?)( ?[{LETTERS}]+)([{''.join(WORD_SUFFIXES)}]?)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The JSON definition at ``path`` without truncation and padding, if it can encode word by word."""
    definition = json.dumps(
        json.loads(Path(path).read_bytes()) | {"truncation": None, "padding": None}
    )
    tokenizer = Tokenizer.from_str(definition)
    whole, *words = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [PROBE_TEXT, *re.findall(r"\s*\S+|\s+", PROBE_TEXT)]
    ]
    if whole != list(chain.from_iterable(words)):
        raise ValueError(
            f"The tokenizer {path} encodes words differently alone than in a text"
        )
    return definition


def split_spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of non-null texts as a view of their bytes, and the index of each text's first word.

    It cuts only before ASCII white space, and not after a character that could be other white space.
    """
    data, offsets = byte_buffers(texts)
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 4)
    opens = is_space.copy()
    opens[1:] &= ~is_space[:-1]
    opens[2:] &= data[:-2] != 0xC2
    opens[3:] &= data[:-3] - np.uint8(0xE1) > 2
    opens[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(opens)
    return binary_array(
        data, np.append(starts, len(data)), pa.string()
    ), np.searchsorted(starts, offsets)


class WordEncoder:
    """A tokenizer inside a task, on that task's one core.

    Most of a tokenizer's time for a word goes to normalising and splitting it. For a plain word that is
    only a change of letters, so it is spelled through a table and handed straight to the BPE model. The
    table is read off the tokenizer, and is not used unless both ways agree on words of every letter.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._merge = self._tokenizer.model.tokenize
        self._ends = dict(
            zip(
                WORD_PREFIXES + WORD_SUFFIXES,
                self._in_full(WORD_PREFIXES + WORD_SUFFIXES),
            )
        )
        self._spelling = {ord(letter): self._spell(letter) for letter in LETTERS}
        self._spelling[ord(" ")] = self._spell(" a").removesuffix(self._spell("a"))

        stems = [
            f"{space}the{letter}re{letter}" for letter in LETTERS for space in ("", " ")
        ]
        probes = stems + [
            head + stem + tail
            for head in WORD_PREFIXES
            for stem in stems[:2]
            for tail in WORD_SUFFIXES
        ]
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        could_hide_a_token = any(
            set(token) <= set(chain(LETTERS, " ", *WORD_PREFIXES, *WORD_SUFFIXES))
            for token in added
        )
        self.has_shortcut = not could_hide_a_token
        self.has_shortcut &= self.encode(probes).to_pylist() == self._in_full(probes)

    def encode(self, words: Sequence[str]) -> pa.Array:
        """The ids of each word, as a list of int32."""
        is_plain = PLAIN_WORD.fullmatch if self.has_shortcut else lambda word: None
        ids, offsets = [], [0]
        for start in range(0, len(words), WORDS_PER_CALL):
            some = words[start : start + WORDS_PER_CALL]
            matches = list(map(is_plain, some))
            others = iter(
                self._in_full([word for word, plain in zip(some, matches) if not plain])
            )
            for plain in matches:
                if plain:
                    head, stem, tail = plain.groups()
                    ids += self._ends[head]
                    ids += map(TOKEN_ID, self._merge(stem.translate(self._spelling)))
                    ids += self._ends[tail]
                else:
                    ids += next(others)
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        )

    def _in_full(self, words: Sequence[str]) -> list[list[int]]:
        return [
            each.ids
            for each in self._tokenizer.encode_batch_fast(
                list(words), add_special_tokens=False
            )
        ]

    def _spell(self, text: str) -> str:
        """What the BPE model is given for ``text``."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(piece for piece, _ in splitter.pre_tokenize_str(text))
            if splitter
            else text
        )
