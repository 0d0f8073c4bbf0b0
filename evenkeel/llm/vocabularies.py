"""A common interface to pretrained tokenizers: token ID to bytes lookup and batch text encoding.

A vocabulary is loaded on the driver and serialized with the tasks, so executors need the tokenizer
library but not the tokenizer file. Every text is encoded with a leading space.
"""

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from evenkeel.llm.words import counts_to_offsets, sum_runs

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SPACE = ord(" ")
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_ENCODE_BATCH_SIZE = 512
# Pre-tokenization regex that a byte-level BPE applies before merging bytes.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Maximum word length passed to tiktoken, whose regex engine overflows the stack on very long runs.
_RANKED_CHARACTERS = 1000


def _build_char_to_byte_map() -> dict[int, int]:
    """Map byte-level BPE placeholders (from U+0100) back to the space and non-printable bytes."""
    escaped_bytes = [
        byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
    ]
    return {256 + i: byte for i, byte in enumerate(escaped_bytes)}


def _merges_in_id_order(config: dict) -> bool:
    """Check that a tokenizer only applies the standard regex split and merges in token ID order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and merged_ids == sorted(set(merged_ids))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's vocabulary and encoding function.

    Attributes:
        entries: the bytes of each token, indexed by token ID.
        encode: encodes space-prefixed texts to token IDs. Never emits special tokens.
        by_word: whether encoding each word separately, with its leading spaces, gives the same IDs
            as encoding the whole text.
    """

    entries: pa.Array
    encode: Callable[[list[str]], list[list[int]]]
    by_word: bool

    @classmethod
    def byte_level(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level BPE tokenizer from its JSON file.

        If token IDs follow merge order, uses tiktoken, which gives the same IDs several times faster.
        """
        config_json = Path(path).read_text("utf-8")
        tokenizer = tokenizers.Tokenizer.from_str(config_json)
        added_tokens = tokenizer.get_added_tokens_decoder()
        char_to_byte = _build_char_to_byte_map()
        entries = [
            (
                added_tokens[token_id].content.encode()
                if token_id in added_tokens
                else tokenizer.id_to_token(token_id)
                .translate(char_to_byte)
                .encode("latin-1")
            )
            for token_id in range(tokenizer.get_vocab_size())
        ]
        is_standard_bpe = _merges_in_id_order(json.loads(config_json))
        ranks = {
            entry: token_id
            for token_id, entry in enumerate(entries)
            if token_id not in added_tokens
        }
        tiktoken_encoding = tiktoken.Encoding(
            Path(path).name,
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        def encode(texts: list[str]) -> list[list[int]]:
            # Set here because the flag is lost when the tokenizer is serialized to executors.
            tokenizer.encode_special_tokens = True
            return [
                (
                    tiktoken_encoding.encode_ordinary(text)
                    if is_standard_bpe and len(text) <= _RANKED_CHARACTERS
                    else tokenizer.encode(text, add_special_tokens=False).ids
                )
                for text in texts
            ]

        return cls(pa.array(entries, pa.binary()), encode, by_word=is_standard_bpe)

    @classmethod
    def pieces(cls, path: str | Path) -> "Vocabulary":
        """Load a SentencePiece model. The model must add the leading space to each text itself."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        entries = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for token_id, piece in enumerate(
                map(model.id_to_piece, range(model.get_piece_size()))
            )
        ]

        def encode(texts: list[str]) -> list[list[int]]:
            return model.encode([text[1:] for text in texts], num_threads=1)

        by_word = not any(b" " in entry.lstrip(b" ") for entry in entries)
        return cls(pa.array(entries, pa.binary()), encode, by_word)

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Load a ``.json`` or ``.model`` file from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / filename
        return cls.byte_level(path) if path.suffix == ".json" else cls.pieces(path)

    @property
    def id_type(self) -> pa.DataType:
        return pa.uint16() if len(self.entries) <= 1 << 16 else pa.uint32()

    def spell(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token IDs and a mask of the texts that round-trip byte for byte."""
        list_type = pa.list_(self.id_type)
        strings = np.asarray(texts.view(pa.string()))
        ids = pa.concat_arrays(
            [
                pa.array(
                    self.encode(strings[start : start + _ENCODE_BATCH_SIZE].tolist()),
                    list_type,
                )
                for start in range(0, len(texts) or 1, _ENCODE_BATCH_SIZE)
            ]
        )
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self.entries.take(ids.values)
        )
        return ids, pc.equal(pc.binary_join(token_bytes, b""), texts).to_numpy(
            zero_copy_only=False
        )


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each text and of each run of spaces that is a safe word boundary.

    A boundary is only safe next to visible ASCII, since any other byte might also be whitespace.
    """
    is_space = data == _SPACE
    is_visible = (data > _SPACE) & (data < 0x7F)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-2] = (
        is_space[1:-1] & ~is_space[:-2] & (is_visible[:-2] | is_visible[2:])
    )
    is_start[text_offsets - 1] = False
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def encode_with_vocabularies(
    texts: Sequence[bytes], *vocabularies: Vocabulary
) -> list[pa.ListArray]:
    """Return the token IDs of the texts for each vocabulary, encoding each distinct word only once.

    A text that is empty, or fails to round-trip in any vocabulary, gets an empty list in all of them.
    """
    data = b"".join(b" " + text for text in texts if text)
    text_offsets = counts_to_offsets([len(text) + bool(text) for text in texts])
    by_word = all(vocabulary.by_word for vocabulary in vocabularies)
    word_offsets = (
        _find_word_starts(np.frombuffer(data, np.uint8), text_offsets)
        if by_word
        else np.unique(text_offsets)
    )
    buffers = [None, pa.py_buffer(word_offsets.astype(np.int32)), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    ids, lossless_masks = zip(
        *(vocabulary.spell(words.dictionary) for vocabulary in vocabularies)
    )

    word_indices = words.indices.to_numpy()
    bounds = np.searchsorted(word_offsets, text_offsets)
    is_lossless = ~sum_runs(
        ~np.logical_and.reduce(lossless_masks)[word_indices], bounds
    )
    valid_indices = word_indices[np.repeat(is_lossless, np.diff(bounds))]
    valid_bounds = counts_to_offsets(np.diff(bounds) * is_lossless)
    token_arrays = (ids_by_word.take(valid_indices) for ids_by_word in ids)
    return [
        pa.ListArray.from_arrays(arr.offsets.take(valid_bounds), arr.values)
        for arr in token_arrays
    ]
