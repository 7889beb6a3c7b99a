"""Test token ids and counts against the reference tokenizer libraries."""

import random
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallywash.llm import bpe, queries
from tallywash.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    resolve_tokenizer_path,
)
from tallywash.llm.token_counts import count_tokens
from tallywash.llm.workers import WordCache
from tests.building import values
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

_RNG = random.Random(0)
_TEXT_FRAGMENTS = [*"ab'st1.,é日▁ \n\r\t  ", "  ", " the", "<|endoftext|>"]
# These ranges include recently added Unicode letters that only some libraries recognize.
_CODE_POINTS = range(0xA700, 0xAC00), range(0x10000, 0x40000, 37)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("".join(f"{chr(code)}'s " for code in codes) for codes in _CODE_POINTS),
    *(random_text(_RNG, 80) for _ in range(20)),
    *("".join(_RNG.choices(_TEXT_FRAGMENTS, k=_RNG.randrange(40))) for _ in range(500)),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


def reference_token_counts(tokenizer_name, texts):
    texts = [text or "" for text in texts]
    if tokenizer_name.endswith(".model"):
        encoded = sentencepiece.SentencePieceProcessor(
            resolve_tokenizer_path(tokenizer_name)
        ).encode(texts)
    else:
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
        encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [len(tokens) for tokens in encoded]


def test_token_ids_match_reference_and_round_trip(spark, library):
    round_trip_df = bpe.round_trip(
        documents(spark, TEXTS), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert values(round_trip_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in enumerate(TEXTS)
    ]


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    id_lists = [
        [_RNG.randrange(id_limit) for _ in range(30)]
        for id_limit in [256, 50_257, 60_000] * 30
    ]
    edge_cases = [None, [], [None, -1, 64]]
    df = table(
        spark, list(enumerate(id_lists + edge_cases)), "n int, token_ids array<int>"
    )
    decoded = values(
        bpe.decode(df, resolve_tokenizer_path(BYTE_TOKENIZER)), "n", "decoded"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [text for _, text in decoded] == [*expected, "", "", "a"]


def test_bpe_merges_by_rank_then_left_to_right():
    a, b, aa, ab = range(4)
    ab_rank, aa_rank = 1 << 32, 2 << 32
    ranks = [{b: ab_rank, a: aa_rank}, {}, {}, {}]
    merged_ids = {ab_rank: ab, aa_rank: aa}
    assert bpe.merge_symbols([a, a, a], ranks, merged_ids) == [aa, a]
    assert bpe.merge_symbols([a, a, b], ranks, merged_ids) == [a, ab]
    assert bpe.merge_symbols([], ranks, merged_ids) == []


def test_invalid_utf8_is_encoded_as_the_replacement_character(spark):
    # The invalid byte is synthetic test data.
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert values(
        bpe.round_trip(invalid_df, resolve_tokenizer_path(BYTE_TOKENIZER)), "decoded"
    ) == ["a�b"]


@pytest.mark.parametrize("name", [PIECE_TOKENIZER, BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_counts_match_reference(spark, name):
    counts_df = count_tokens(
        documents(spark, TEXTS), resolve_tokenizer_path(name), table_slots=512
    )
    assert values(counts_df, "doc_id", "n_tokens") == list(
        enumerate(reference_token_counts(name, TEXTS))
    )


@pytest.mark.parametrize("settings", [{"sample_docs": 0}, {"table_slots": 2}, {}])
def test_token_counts_match_across_lookup_tiers_without_shuffle(spark, settings):
    docs = documents(spark, TEXTS[-520:], spark.sparkContext.defaultParallelism)
    counts_df = count_tokens(docs, resolve_tokenizer_path(PIECE_TOKENIZER), **settings)
    assert values(counts_df, "n_tokens") == sorted(
        reference_token_counts(PIECE_TOKENIZER, TEXTS[-520:])
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("operator", "column", "expected"),
    [(bpe.encode, "token_ids", [31373, 995]), (count_tokens, "n_tokens", 2)],
)
def test_null_ids_duplicate_rows_conflicting_columns_and_empty_input(
    spark, operator, column, expected
):
    df = table(spark, [(None, "hello world")] * 2, "doc_id bigint, text string")
    docs = with_conflicting_columns(df, column, "word")
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert values(operator(docs, path)) == [(None, "hello world", expected, "mine")] * 2
    assert values(operator(docs.limit(0), path)) == []


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    docs = documents(spark, ["a"])
    multiword_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    multiword_tokenizer.add_tokens(["New York"])
    multiword_tokenizer.save(str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="span words"):
        count_tokens(docs, str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(docs, resolve_tokenizer_path("word_bpe_49k.json"))


def test_word_cache_is_bounded_and_retains_frequent_short_words():
    cache_misses = []
    cache = WordCache(lambda word: cache_misses.append(word) or len(word), capacity=10)
    for i in range(1000):
        assert (cache["the"], cache[f"{i:04d}"], cache["x" * 99]) == (3, 4, 99)
    assert (
        len(cache) <= 10
        and cache_misses.count("the") == 1
        and cache_misses.count("x" * 99) == 1000
    )


def test_queries_return_digests_and_flag_long_texts(spark, tmp_path):
    texts = [None, "hello world", "é" + " a" * 4095, "é" + " a" * 4096]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(queries.document_token_counts(spark, str(tmp_path))) == [
        (0, 0, 0, False),
        (1, 11, 3, False),
        (2, 8192, 4096, False),
        (3, 8194, 4097, True),
    ]
    empty_digest, ids_digest, text_digest = (
        sha256(data).hexdigest() for data in (b"", b"31373,995", b"hello world")
    )
    digests = values(queries.bpe_digests(spark, str(tmp_path)))
    assert digests[:2] == [
        (0, 0, empty_digest, empty_digest),
        (1, 2, ids_digest, text_digest),
    ]
