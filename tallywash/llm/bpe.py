"""Byte-level BPE encoding and decoding that matches the `tokenizers` library.

Text is split into pre-tokens. Each pre-token's bytes form a doubly linked list, and a priority
queue of merge ranks selects the next adjacent pair to merge. This is O(n log n), so even text with
no word boundaries is encoded in full. No shuffle is needed: the vocabulary is broadcast, and each
worker caches recently seen pre-tokens.

Every input row, including duplicates, produces one output row. Null text is treated as empty and
yields no tokens. Input columns are preserved unless an output column has the same name.
"""

import json
import re
from array import array
from collections.abc import Iterator
from functools import cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallywash.llm.spans import to_utf8_buffers
from tallywash.llm.workers import (
    WorkerSingleton,
    WordCache,
    prepare_for_udf,
    map_texts,
    slice_by_bytes,
)

# The ByteLevel pre-tokenizer regex, with placeholders for letters, numbers and whitespace.
PRE_TOKEN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

WORD_CACHE_SIZE = 200_000

# Each heap entry is a packed integer: the position in these low bits, the merge rank above them.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add `token_ids`. Special tokens in the text map to their ids, but none are inserted."""
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)
    ids = map_texts(lambda texts: codec.get().encode(texts), text, "array<int>")
    return prepare_for_udf(docs).withColumn("token_ids", ids)


def decode(
    df: DataFrame, tokenizer_path: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Add `decoded`: the concatenated token strings, with invalid UTF-8 replaced by U+FFFD.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    codec = _broadcast_codec(df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_bytes(pc.list_value_length(batch)):
                yield codec.get().decode(batch[batch_slice])

    id_lists = F.coalesce(F.col(token_ids).cast("array<int>"), F.array())
    return df.withColumn("decoded", F.arrow_udf(decode_batches, "string")(id_lists))


def round_trip(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Encode and then decode the text in a single Python UDF pass."""
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.get().decode(ids)], ["ids", "decoded"]
        )

    result = map_texts(encode_and_decode, text, "ids array<int>, decoded string")
    return prepare_for_udf(docs).withColumns(
        {"token_ids": result["ids"], "decoded": result["decoded"]}
    )


def merge_symbols(
    symbols: list, ranks: list[dict[int, int]], merged: dict[int, int]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties, until no merge applies.

    `ranks[a][b]` is a pair's rank, shifted by `_POSITION_BITS`, and `merged[rank]` is the resulting
    token id. A merge invalidates the pairs on both sides. Their heap entries are deleted lazily:
    a popped entry is skipped if its rank no longer matches the current rank at that position.
    """
    length = len(symbols)
    prev_pos = list(range(-1, length))
    next_pos = list(range(1, length + 1))
    current_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)]
    heap = [rank + pos for pos, rank in enumerate(current_ranks) if rank]
    current_ranks.append(None)
    heapify(heap)
    while heap:
        entry = heappop(heap)
        pos = entry & _POSITION_MASK
        if current_ranks[pos] != entry - pos:
            continue
        symbol = symbols[pos] = merged[current_ranks[pos]]
        removed_pos = next_pos[pos]
        symbols[removed_pos] = current_ranks[removed_pos] = current_ranks[pos] = None
        left_pos = prev_pos[pos]
        right_pos = next_pos[removed_pos]
        next_pos[pos], prev_pos[right_pos] = right_pos, pos
        if right_pos < length:
            rank = current_ranks[pos] = ranks[symbol].get(symbols[right_pos])
            if rank:
                heappush(heap, rank + pos)
        if left_pos >= 0:
            rank = current_ranks[left_pos] = ranks[symbols[left_pos]].get(symbol)
            if rank:
                heappush(heap, rank + left_pos)
    return [symbol for symbol in symbols if symbol is not None]


class Codec:
    """Per-worker BPE codec built from a vocabulary, rank-ordered merges and added tokens."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        added: dict[str, int],
        patterns: tuple[str, str],
    ):
        alphabet = _byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in added.items()
        }
        # The last entry is an empty sentinel that all unknown ids map to.
        self._strings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

        ranks = [{} for _ in range(len(self._strings))]
        merged = {}
        for index, (left, right) in enumerate(merges, start=1):
            rank = ranks[vocabulary[left]][vocabulary[right]] = index << _POSITION_BITS
            merged[rank] = vocabulary[left + right]
        byte_ids = [vocabulary[char] for char in alphabet]
        self._words = WordCache(
            partial(_encode_pre_token, byte_ids, ranks, merged), WORD_CACHE_SIZE
        )
        self._narrow, self._wide = map(re.compile, patterns)
        self._added = {
            content: array("i", [token_id]).tobytes()
            for content, token_id in added.items()
        }
        longest_first = map(re.escape, sorted(added, key=len, reverse=True))
        self._added_token = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        encoded = [self._text_ids(text) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._strings) - 1
        ids = np.asarray(id_lists.flatten().fill_null(unknown_id))
        data, token_starts = to_utf8_buffers(
            self._strings.take(np.minimum(ids.view(np.uint32), unknown_id))
        )
        offsets = np.asarray(id_lists.offsets)
        bounds = pairwise(token_starts[offsets - offsets[0]].tolist())
        return pa.array(
            [str(data[start:end], "utf-8", "replace") for start, end in bounds],
            pa.string(),
        )

    def _text_ids(self, text: str) -> bytes:
        ids = []
        pattern = self._wide if _NON_BMP_PATTERN.search(text) else self._narrow
        for index, segment in enumerate(self._added_token.split(text)):
            if index % 2:
                ids.append(self._added[segment])
            else:
                ids += map(self._words.__getitem__, pattern.findall(segment))
        return b"".join(ids)


def _encode_pre_token(
    byte_ids: list[int], ranks: list[dict], merged: dict, word: str
) -> bytes:
    """Encode a pre-token as packed int32 ids, which are compact to cache and fast to join."""
    symbols = [byte_ids[byte] for byte in word.encode()]
    return array("i", merge_symbols(symbols, ranks, merged)).tobytes()


def _byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


@cache
def _pre_token_patterns() -> tuple[str, str]:
    """Build the BMP-only and full Unicode variants of `PRE_TOKEN`; the former is much faster.

    Character classes vary by Unicode version, so they are derived from the `tokenizers` library.
    """
    # All Unicode planes with assigned scripts, excluding surrogates.
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    bmp_classes, full_classes = {}, {}
    for name, pattern in _CHAR_CLASSES.items():
        runs = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            characters
        )
        full_classes[name] = "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)
        bmp_classes[name] = _NON_BMP_PATTERN.split(full_classes[name])[0]
    return PRE_TOKEN.format(**bmp_classes), PRE_TOKEN.format(**full_classes)


def _broadcast_codec(spark: SparkSession, tokenizer_path: str) -> WorkerSingleton:
    """Load and broadcast a tokenizer, rejecting unsupported settings that would yield wrong ids."""
    config = json.loads(Path(tokenizer_path).read_bytes())
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config["added_tokens"]
    unsupported_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    added_ids = {token["content"]: token["id"] for token in added}
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    return WorkerSingleton(
        spark, Codec, model["vocab"], merges, added_ids, _pre_token_patterns()
    )
