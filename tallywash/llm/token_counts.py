"""Compute exact token counts without encoding most of the text.

Tokens never cross the space after a word, so a text's token count is the sum of its pre-token
counts. These come from a two-tier lookup in the task that reads the text. A broadcast hash table
holds frequent pre-tokens. The rest use a per-worker cache backed by the tokenizer library.
Pre-tokens are never shuffled.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from tallywash.llm.spans import mix64, pack_span_prefixes, to_utf8_buffers
from tallywash.llm.workers import (
    WorkerSingleton,
    WordCache,
    prepare_for_udf,
    map_texts,
    sanitize_text,
    text_slices,
)

WORD_CACHE_SIZE = 400_000

# Each slot stores the full pre-token (up to 15 bytes plus its length), so there are no false hits.
_SLOT_DTYPE = np.dtype([("head", "<u8"), ("tail", "<u8"), ("tokens", "<u2")])
_MAX_KEY_BYTES = 15
_SAMPLE_TASKS = 8

# Tokenizers special-case the start of a text, so later pre-tokens are counted with this prefix.
_ANCHOR = "a"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    table_slots: int = 1 << 19,
    sample_docs: int = 20_000,
) -> DataFrame:
    """Add an `n_tokens` column using a `tokenizers` (.json) or `sentencepiece` (.model) file.

    No special tokens, truncation or padding are applied. Null and empty texts count as 0, rows are
    counted independently, and an existing `n_tokens` column is replaced. Raises `ValueError` if the
    vocabulary has tokens that span words.

    The lookup table uses 18 bytes for each of `table_slots` and is built from about `sample_docs`
    random documents. These settings only affect which tier serves a lookup, never the counts.
    """
    model = Path(tokenizer_path).suffix, Path(tokenizer_path).read_bytes()
    _check_no_cross_word_tokens(*model)
    docs = prepare_for_udf(docs)
    texts = docs.select(sanitize_text(text).alias("text"))
    frequent_words = _frequent_pre_tokens(texts, table_slots // 2, sample_docs)
    table = _build_lookup_table(
        frequent_words,
        _make_continuation_counter(_make_token_counter(*model)),
        table_slots,
    )
    counter = WorkerSingleton(docs.sparkSession, _TieredTokenCounter, table, *model)
    counts = map_texts(lambda texts: counter.get().count(texts), text, "bigint")
    return docs.withColumn("n_tokens", counts)


class _TieredTokenCounter:
    """Per-worker token counter that tries the lookup table, then the cache, then the tokenizer."""

    def __init__(self, table: np.ndarray, suffix: str, model_bytes: bytes):
        self._table = table
        self._count = _make_token_counter(suffix, model_bytes)
        self._cache = WordCache(
            _make_continuation_counter(self._count), WORD_CACHE_SIZE
        )

    def count(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(texts)
        starts, lengths, is_first = _find_pre_token_spans(data, offsets)
        slots, head, tail = _compute_lookup_keys(
            data, starts, lengths, len(self._table)
        )
        entries = self._table.take(slots)
        counts = entries["tokens"].astype(np.int64)
        is_miss = ((entries["head"] != head) | (entries["tail"] != tail)) & ~is_first
        counts[is_miss] = [
            self._cache[word]
            for word in _extract_spans(data, starts[is_miss], lengths[is_miss])
        ]
        first_words = _extract_spans(data, starts[is_first], lengths[is_first])
        counts[is_first] = [self._count(word.decode()) for word in first_words]
        prefix_sums = np.concatenate([[0], np.cumsum(counts)])
        return pa.array(np.diff(prefix_sums[starts.searchsorted(offsets)]))


def _find_pre_token_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's start and length, and whether it is the first in its text.

    Texts are split before a space unless it may continue a whitespace run, which can be a single
    token. In UTF-8, all multibyte spaces and the word marker U+2581 begin with C2, E1, E2 or E3.
    """
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    after_word = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    boundary_types = np.zeros(len(data) + 1, np.int8)
    boundary_types[spaces[after_word]] = 1
    boundary_types[offsets] = 2
    boundaries = np.flatnonzero(boundary_types != 0)
    return boundaries[:-1], np.diff(boundaries), boundary_types[boundaries[:-1]] == 2


def _extract_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    buffer = data.tobytes()
    return [
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    ]


def _compute_lookup_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's slot index and both halves of its key. Oversized spans never match."""
    head = pack_span_prefixes(data, starts, lengths)
    tail = pack_span_prefixes(data, starts + 8, np.minimum(lengths, _MAX_KEY_BYTES) - 8)
    tail |= np.minimum(lengths, _MAX_KEY_BYTES + 1).astype(np.uint64) << 56
    return (mix64(mix64(head) + tail) % num_slots).astype(np.int64), head, tail


def _frequent_pre_tokens(texts: DataFrame, limit: int, sample_docs: int) -> pa.Array:
    """Return up to `limit` short pre-tokens, most frequent first, merging each task's top-k."""

    def count_top_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = Counter()
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                data, offsets = to_utf8_buffers(chunk)
                starts, lengths, is_first = _find_pre_token_spans(data, offsets)
                is_eligible = (lengths <= _MAX_KEY_BYTES) & ~is_first
                frequencies.update(
                    _extract_spans(data, starts[is_eligible], lengths[is_eligible])
                )
                if len(frequencies) > 2 * limit:
                    frequencies = Counter(dict(frequencies.most_common(limit)))
        top_k = dict(frequencies.most_common(limit))
        columns = [
            pa.array(list(top_k), pa.binary()),
            pa.array(top_k.values(), pa.int64()),
        ]
        yield pa.record_batch(columns, ["word", "seen"])

    fraction = min(1.0, sample_docs / max(texts.count(), 1))
    sample = texts.sample(fraction, seed=0).repartition(_SAMPLE_TASKS)
    partial_counts = sample.mapInArrow(
        count_top_pre_tokens, "word binary, seen bigint"
    ).toArrow()
    totals = partial_counts.group_by("word").aggregate([("seen", "sum")])
    return totals.sort_by([("seen_sum", "descending")])["word"].combine_chunks()[:limit]


def _build_lookup_table(
    words: pa.Array, count_fn: Callable[[bytes], int], num_slots: int
) -> np.ndarray:
    """Build a direct-mapped hash table (no probing), keeping the first word on a collision."""
    table = np.zeros(num_slots, _SLOT_DTYPE)
    data, offsets = to_utf8_buffers(words)
    slots, head, tail = _compute_lookup_keys(
        data, offsets[:-1], np.diff(offsets), num_slots
    )
    used_slots, first_indices = np.unique(slots, return_index=True)
    table["head"][used_slots], table["tail"][used_slots] = (
        head[first_indices],
        tail[first_indices],
    )
    table["tokens"][used_slots] = [
        count_fn(word) for word in words.take(first_indices).to_pylist()
    ]
    return table


def _make_token_counter(suffix: str, model_bytes: bytes) -> Callable[[str], int]:
    """Return a function that counts the tokens in a full text using the tokenizer library."""
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_continuation_counter(
    count_fn: Callable[[str], int],
) -> Callable[[bytes], int]:
    """Return a function that counts the tokens in a pre-token that is not first in its text."""
    anchor_tokens = count_fn(_ANCHOR)
    return lambda word: count_fn(_ANCHOR + word.decode()) - anchor_tokens


def _check_no_cross_word_tokens(suffix: str, model_bytes: bytes) -> None:
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        pieces = processor.id_to_piece(list(range(len(processor))))
    else:
        tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        pieces = [
            tokenizer.decode([token], False) for token in tokenizer.get_vocab().values()
        ]
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        pieces += [f"{token.content} " for token in added_tokens if token.rstrip]
    if any(re.search(r"[^\s▁][ ▁]", piece) for piece in pieces):
        raise ValueError(
            "the tokenizer has tokens that span words, so word counts do not add up"
        )
