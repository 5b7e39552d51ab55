"""Encode text with a ``tokenizers`` file, caching the token ids of each distinct word."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.texts import Texts

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ID_BYTES = 4

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 512

_BLANK = bytes(byte in b" \n" for byte in range(256))
_LETTER = bytes(byte < 0x80 and chr(byte).isalpha() for byte in range(256))
_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))
# Lead bytes that never start whitespace; the four excluded ones can start a Unicode space.
_VISIBLE = bytes(
    byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE, whose tokens never cross ``_word_bounds``."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or not token["content"].isascii()
            or set(token["content"]) & set(" \n.,;:!?")
            for token in config.get("added_tokens", [])
        )
    )


def broadcast_encoder(spark: SparkSession, path: str | None) -> Callable[[], "Encoder"]:
    """Return a getter for the Python worker's encoder, whose word cache is reused across tasks.

    The tokenizer file is broadcast, so executors do not need a local copy. ``path`` defaults to the
    byte-level BPE in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": file.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._by_word = _is_plain_byte_level_bpe(config)
        # An added token ends the preceding segment, changing how its trailing whitespace is split.
        added_leads = {
            token["content"].encode()[0] for token in config.get("added_tokens", [])
        }
        self._word_leads = bytes(
            _VISIBLE[byte] and byte not in added_leads for byte in range(256)
        )
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._by_word:
            ids = [self._ids(text or "") for text in column.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

        texts = Texts.of(column)
        words = Texts(texts.data, self._word_bounds(texts))
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words.to_arrow()]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(encoded.dictionary[num_cached:])]
        )
        self._words = encoded.dictionary[:_WORD_CACHE_SIZE]
        self._word_ids = word_ids[:_WORD_CACHE_SIZE]
        _, offsets, ids = word_ids.take(encoded.indices[num_cached:]).buffers()
        bounds = np.frombuffer(offsets, np.int32)[
            np.searchsorted(words.bounds, texts.bounds)
        ]
        bounds = bounds.astype(np.int64) // ID_BYTES
        return np.frombuffer(ids, "<u4", bounds[-1]), bounds

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoded.ids, "<u4")

    def _word_bounds(self, texts: Texts) -> np.ndarray:
        """Find safe split offsets: before a word's leading whitespace and trailing punctuation."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[:-2] = texts.marks(_BLANK)[:-1] & texts.marks(self._word_leads)[1:]
        is_boundary[1:-1] |= texts.marks(_LETTER)[:-1] & texts.marks(_PUNCTUATION)[1:]
        # A text's trailing whitespace never starts a word, whatever the next text begins with.
        is_boundary[texts.bounds - 1] = False
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as bytes.

        A token covers one byte per character of its vocabulary entry, which locates the word ends.
        """
        starts = range(0, len(words), _WORDS_PER_CALL)
        batches = (
            words[start : start + _WORDS_PER_CALL].cast(pa.string()) for start in starts
        )
        ids = np.concatenate(
            [np.empty(0, "<u4"), *(self._ids(batch.to_pylist()) for batch in batches)]
        )
        word_ends = lengths_to_offsets(pc.binary_length(words).to_numpy())
        bounds = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_ends)
        return Texts(ids.tobytes(), ID_BYTES * bounds).to_arrow()
