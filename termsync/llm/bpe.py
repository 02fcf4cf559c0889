"""Byte-pair encoding and decoding with batched numpy merge rounds.

The symbols of many words lie in one flat array.  In each round every word merges its
neighbouring pair of lowest rank, wherever it occurs in the word; ranks are found by binary
search over the sorted keys of all merge rules.  Words that have no pair left are done.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.llm.text_pieces import PieceEncoder
from termsync.llm.words import text_function


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    itself where it is printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary(NamedTuple):
    """What encoding and decoding need of a tokenizer file, as arrays to broadcast."""

    tokens: list[str]
    special: dict[str, int]
    split: str
    inner: np.ndarray
    final: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer JSON file of a byte-level BPE model with an end-of-word suffix,
    lower-cased NFC text and white space dropped.  Raises ValueError for other kinds."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, suffix = spec["model"], spec["model"].get("end_of_word_suffix")
    steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
    if model["type"] != "BPE" or not suffix or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
        raise ValueError(f"{path} does not hold a lower-casing BPE model with word ends")
    ids = model["vocab"]
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
    for token, number in [*ids.items(), *special.items()]:
        tokens[number] = token
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    keys = np.array([ids[a] * len(tokens) + ids[b] for a, b in pairs], np.int64)
    merged = np.array([ids[a + b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    symbols = byte_symbols()
    return Vocabulary(
        tokens,
        special,
        spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
        np.array([ids[s] for s in symbols], np.int64),
        np.array([ids[s + suffix] for s in symbols], np.int64),
        keys[order],
        order,
        merged,
    )


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each non-empty word, as little-endian unsigned 32-bit integers."""
    if not words:
        return []
    lengths = np.array([len(word) for word in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    symbols = vocabulary.inner[data]
    last = np.cumsum(lengths) - 1
    symbols[last] = vocabulary.final[data[last]]
    word = np.repeat(np.arange(len(words)), lengths)
    done_symbols, done_words = [], []
    never = len(vocabulary.merged)
    while len(symbols):
        keys = symbols[:-1] * len(vocabulary.tokens) + symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), never - 1)
        found = (vocabulary.pair_keys[at] == keys) & (word[:-1] == word[1:])
        ranks = np.append(np.where(found, vocabulary.pair_ranks[at], never), never)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
        chosen = (ranks == lowest) & (ranks < never)
        # of overlapping pairs, as in "aaa", every other one is merged, from the left
        positions = np.flatnonzero(chosen)
        if len(positions):
            run_starts = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
            offset = np.arange(len(positions)) - np.repeat(run_starts, np.diff(run_starts, append=len(positions)))
            positions = positions[offset % 2 == 0]
            symbols[positions] = vocabulary.merged[ranks[positions]]
        kept = np.ones(len(symbols), bool)
        kept[positions + 1] = False
        finished = lowest == never
        done_symbols.append(symbols[finished])
        done_words.append(word[finished])
        symbols, word = symbols[kept & ~finished], word[kept & ~finished]
    all_words = np.concatenate(done_words)
    ordered = np.concatenate(done_symbols)[np.argsort(all_words, kind="stable")].astype("<u4").tobytes()
    ends = (4 * np.cumsum(np.bincount(all_words, minlength=len(words)))).tolist()
    return [ordered[start:end] for start, end in zip([0, *ends], ends)]


def piece_encoder(vocabulary: Vocabulary) -> PieceEncoder:
    """Encoder of texts to token ids, as little-endian unsigned 32-bit integers."""
    pattern = regex.compile(vocabulary.split)
    special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def split(piece: str) -> list[bytes | int]:
        """The words of a piece as UTF-8, special tokens as their ids."""
        parts: list[bytes | int] = []
        for part in special.split(piece) if special else [piece]:
            if part in vocabulary.special:
                parts.append(vocabulary.special[part])
            elif part:
                # a final sigma is lower-cased like any other
                text = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                parts += [word.encode() for word in pattern.findall(text)]
        return parts

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        plain = [piece for piece in pieces if piece.isascii() and piece.isalpha()]
        known = dict(zip(plain, merge_words([piece.lower().encode() for piece in plain], vocabulary)))
        others = {piece: split(piece) for piece in pieces if piece not in known}
        words = list({part for parts in others.values() for part in parts if isinstance(part, bytes)})
        ids = dict(zip(words, merge_words(words, vocabulary)))
        for piece, parts in others.items():
            known[piece] = b"".join([ids[p] if isinstance(p, bytes) else p.to_bytes(4, "little") for p in parts])
        return [known[piece] for piece in pieces]

    return PieceEncoder(encode_pieces, vocabulary.special, most_bytes=48 << 20)


_encoders: dict[int, tuple[Vocabulary, PieceEncoder]] = {}


def shared_encoder(vocabulary: Vocabulary) -> PieceEncoder:
    """The encoder of this worker process for ``vocabulary``: later tasks reuse what
    earlier ones have encoded."""
    if id(vocabulary) not in _encoders:
        _encoders.clear()
        _encoders[id(vocabulary)] = vocabulary, piece_encoder(vocabulary)
    return _encoders[id(vocabulary)][1]


def decode(ids: np.ndarray, tokens: np.ndarray) -> str:
    """The tokens of ``ids``, special ones included, with a space between them: the file
    names no decoder, so byte symbols and word ends stay as they are in the vocabulary."""
    return " ".join(tokens[ids].tolist())


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text_col: str = "text", digests: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    Returns for every row of ``docs``: ``doc`` (a struct of all its columns), ``n_tokens``,
    ``ids`` (token ids as little-endian unsigned 32-bit integers, in one binary value) and
    ``decoded``.  A NULL or blank text has no tokens and decodes to an empty text.  With
    ``digests``, ``ids`` and ``decoded`` are the lowercase hex SHA-256 of those values.
    """
    packed = docs.select(F.struct("*").alias("doc"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder = shared_encoder(vocabulary.value)
        tokens = np.array(vocabulary.value.tokens, object)
        encoded = encoder.encode(batch.column("text").to_pylist())
        decoded = [decode(np.frombuffer(ids, "<u4"), tokens) for ids in encoded]
        counts = pa.array([len(ids) // 4 for ids in encoded], pa.int64())
        if digests:
            encoded = [hashlib.sha256(ids).hexdigest() for ids in encoded]
            decoded = [hashlib.sha256(text.encode()).hexdigest() for text in decoded]
        return [counts, pa.array(encoded, pa.string() if digests else pa.binary()), pa.array(decoded, pa.string())]

    code = text_function(run, f"n_tokens long, ids {'string' if digests else 'binary'}, decoded string")
    coded = packed.select("doc", code(F.struct(F.col(f"doc.`{text_col}`").alias("text"))).alias("coded"))
    return coded.select("doc", "coded.*")
