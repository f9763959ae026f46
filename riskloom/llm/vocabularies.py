"""Public tokenizer files, and fast exact encoding with them on executors.

A tokenizer library spends most of its time re-encoding repeated words. Each block of texts is therefore split into
segments at boundaries where the tokenizer always splits, and only uncached segments are passed to the library.
"""

from __future__ import annotations

import hashlib
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm import ragged
from riskloom.llm.words import Words

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

_MAX_FILE_BYTES = 64 * 2**20

# These limits cap each loaded tokenizer's cache of short segments at about 45 MB.
_MAX_CACHE_ENTRIES = 250_000
_MAX_CACHED_SEGMENT_BYTES = 32

_SEGMENTS_PER_CALL = 256

# Synthetic text covering every kind of split point. If segmenting changes its encoding, the tokenizer gets whole texts.
_PROBE_TEXT = "It's  an A.B, isn't it?!\n\n'sΣ. 12,5 é ́x  y \tz.\r\n a#b <|endoftext|> ok.<s> 中文 "


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


def _build_whitespace_end_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a whitespace character."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code).encode() for code in range(0x3001) if chr(code).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


_IS_SPACE = _build_byte_mask(b" \t\n\r")
_IS_PUNCTUATION = _build_byte_mask(b",.!?;:#$%&*")
_IS_LETTER = _build_byte_mask(bytes(code for code in range(128) if chr(code).isalpha()))
_IS_WHITESPACE_END = _build_whitespace_end_table()


def _find_split_offsets(content: np.ndarray) -> np.ndarray:
    """Return the byte offsets where whitespace starts or a punctuation mark follows a letter."""
    offsets = np.flatnonzero((_IS_SPACE | _IS_PUNCTUATION).take(content[2:])) + 2
    prev_bytes = content[offsets - 1]
    follows_text = ~_IS_WHITESPACE_END[content[offsets - 2], prev_bytes]
    return offsets[
        np.where(_IS_SPACE[content[offsets]], follows_text, _IS_LETTER[prev_bytes])
    ]


class Encoder(ABC):
    """A loaded tokenizer. It adds no special tokens, and neither truncates nor pads."""

    def __init__(self) -> None:
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated int32 token IDs of all texts, and each text's bounds in that array."""
        segments, segment_bounds = self._segments(texts)
        dict_encoded = segments.dictionary_encode()
        unique_segments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        encodings = pa.array(
            list(map(self._remembered.get, unique_segments)), pa.binary()
        )
        if encodings.null_count:
            is_cache_miss = encodings.is_null()
            uncached_segments = unique_segments[
                is_cache_miss.to_numpy(zero_copy_only=False)
            ]
            encodings = pc.replace_with_mask(
                encodings, is_cache_miss, self._learn(uncached_segments)
            )
        content, bounds = ragged.from_binary_array(encodings.take(dict_encoded.indices))
        return content.view("<i4"), bounds[segment_bounds] // 4

    def _learn(self, segments: np.ndarray) -> pa.Array:
        batches = (
            segments[start : start + _SEGMENTS_PER_CALL]
            for start in range(0, len(segments), _SEGMENTS_PER_CALL)
        )
        ids, counts = zip(
            *(self._encode_each(list(map(bytes.decode, batch))) for batch in batches),
            strict=True,
        )
        encodings = ragged.to_binary_array(
            np.concatenate(ids), ragged.lengths_to_bounds(np.concatenate(counts))
        )
        if free_slots := _MAX_CACHE_ENTRIES - len(self._remembered):
            entries = zip(
                segments, encodings.to_numpy(zero_copy_only=False), strict=True
            )
            self._remembered.update(
                islice(
                    (
                        entry
                        for entry in entries
                        if len(entry[0]) <= _MAX_CACHED_SEGMENT_BYTES
                    ),
                    free_slots,
                )
            )
        return encodings

    @abstractmethod
    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable segments. Return the segments and each text's bounds among them."""

    @abstractmethod
    def _encode_each(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments with the library. Return the concatenated token IDs and the token count per segment."""

    @property
    @abstractmethod
    def is_byte_fallback(self) -> np.ndarray:
        """Mask, indexed by token ID, of tokens that are raw bytes of an out-of-vocabulary character."""


class JsonEncoder(Encoder):
    """An encoder backed by the ``tokenizers`` library that produces exactly the same token IDs."""

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = _PROBE_TEXT.encode()
        split_offsets = [
            0,
            *_find_split_offsets(np.frombuffer(probe, np.uint8)),
            len(probe),
        ]
        ids, _ = self._encode_each(
            [probe[start:end].decode() for start, end in pairwise(split_offsets)]
        )
        self._can_cut = (
            ids.tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        content, text_bounds = ragged.from_binary_array(texts)
        is_split = np.zeros(len(content) + 1, bool)
        is_split[_find_split_offsets(content)] = self._can_cut
        is_split[text_bounds] = True
        split_offsets = np.flatnonzero(is_split)
        return ragged.to_binary_array(content, split_offsets), np.searchsorted(
            split_offsets, text_bounds
        )

    def _encode_each(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<i4"), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(segments)
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The raw bytes of each token, indexed by token ID. Requires a lossless byte-level vocabulary."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and not pre_tokenizer.add_prefix_space
        )
        if not is_byte_level or self._tokenizer.normalizer is not None:
            raise ValueError(
                "this needs a byte-level vocabulary that leaves texts unchanged"
            )
        # Printable Latin-1 bytes map to themselves; the rest map to consecutive code points starting at 256.
        alphabet = {ord(symbol) for symbol in pre_tokenizers.ByteLevel.alphabet()}
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in alphabet), 256)
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        tokens = enumerate(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        )
        return pa.array(
            [
                (
                    text.encode()
                    if i in added_tokens
                    else text.translate(byte_decoder).encode("latin-1")
                )
                for i, text in tokens
            ]
        )

    @cached_property
    def is_byte_fallback(self) -> np.ndarray:
        return np.array(
            [
                token.decode(errors="ignore").encode() != token
                for token in self.token_bytes.to_pylist()
            ]
        )

    @cached_property
    def starts_inside_character(self) -> np.ndarray:
        """Mask, indexed by token ID, of tokens that start with a UTF-8 continuation byte."""
        content, bounds = ragged.from_binary_array(self.token_bytes)
        return content[bounds[:-1]] & 0xC0 == 0x80

    @cached_property
    def longest_added_token(self) -> int:
        """The byte length of the longest added token. Added tokens are matched before any splitting."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return max((len(token.content.encode()) for token in added_tokens), default=0)


class SentencePieceEncoder(Encoder):
    """A SentencePiece model applied word by word, so any run of whitespace counts as one space."""

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = Words(texts)
        word_bytes = words.content[words.is_word_byte]
        return (
            ragged.to_binary_array(
                word_bytes, ragged.lengths_to_bounds(words.ends - words.starts)
            ),
            words.bounds,
        )

    def _encode_each(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._model.encode(segments, num_threads=1)
        return np.fromiter(chain.from_iterable(ids), "<i4"), np.fromiter(
            map(len, ids), np.int64
        )

    @cached_property
    def is_byte_fallback(self) -> np.ndarray:
        ids = list(range(self._model.vocab_size()))
        return np.array(self._model.is_byte(ids)) | np.array(
            self._model.is_unknown(ids)
        )


@dataclass(frozen=True)
class _TokenizerFile:
    kind: type[JsonEncoder | SentencePieceEncoder]
    content: bytes

    @cached_property
    def encoder(self) -> Encoder:
        return self.kind(self.content)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, broadcast so that executors do not need a local copy.

    ``version`` combines the file name with a hash of its content.
    """

    version: str
    file: Broadcast[_TokenizerFile]

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, directory: str | None = None
    ) -> Vocabulary:
        """Load a ``.json`` or SentencePiece ``.model`` file from a local directory, by default ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        content = path.read_bytes()
        encoder_cls = SentencePieceEncoder if path.suffix == ".model" else JsonEncoder
        version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        return cls(
            version, spark.sparkContext.broadcast(_TokenizerFile(encoder_cls, content))
        )

    def encoder(self) -> Encoder:
        """Return the loaded tokenizer. A worker caches it with the broadcast for as long as its tasks use it."""
        return self.file.value.encoder
