import sys
import unicodedata
from random import Random

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import corpus, generate_prose
from tests.support import frame
from tillstream.llm import vocabulary as vocabulary_module
from tillstream.llm.bpe import decode_ids, encode_texts, load_vocabulary
from tillstream.llm.perfect_hash import PerfectHash
from tillstream.llm.vocabulary import SPLIT_PATTERN, Encoder

EDGE_CASE_TEXTS = [
    "",
    "  a  \n\n b\t",
    "it's I'LL",
    "<|endoftext|>",
    "\x1c\x1c a\x85  ᠎",
    "aaaaaaa",
    "12345 ٣½",
]


def build_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=50)
@given(st.lists(st.binary(max_size=6), min_size=1, max_size=200, unique=True))
def test_hash_is_perfect_and_minimal(keys):
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_whole_ids_resolves_only_vocabulary_tokens():
    vocabulary = load_vocabulary()
    tokens = vocabulary.tokens.to_pylist()
    assert vocabulary.whole_ids([*tokens, b"no such token"]).tolist() == [
        *range(len(tokens)),
        -1,
    ]


def test_token_ids_match_tiktoken_across_unicode_categories(monkeypatch):
    monkeypatch.setattr(vocabulary_module, "_MEMO_BYTES", 1000)
    vocabulary, rng = load_vocabulary(), Random(0)
    characters = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cs", "Co", "Cn")
    ]
    texts = [
        f"a{c}'s {c}{c}1" for c in characters[:13_000] + rng.sample(characters, 5000)
    ]
    encoder = Encoder(vocabulary)
    reference_encode = build_tiktoken_encoder(vocabulary)
    for batch in (
        texts,
        EDGE_CASE_TEXTS,
        [""],
        ["ab" * 20_000, generate_prose(rng, 500)],
    ):
        assert encoder.encode(batch).to_pylist() == list(map(reference_encode, batch))


def test_corpus_encode_decode_round_trip(spark):
    vocabulary = load_vocabulary()
    rows = [
        (None, None),
        (1, "é😀"),
        (1, "é😀"),
        *enumerate(EDGE_CASE_TEXTS),
        (9, generate_prose(Random(0), 25_000)),
    ]
    encoded_df = encode_texts(
        corpus(spark, rows), vocabulary, keep=["text", "token_ids"], round_trip=True
    )
    actual = encoded_df.withColumn(
        "again", decode_ids("token_ids", vocabulary)
    ).collect()
    reference_encode = build_tiktoken_encoder(vocabulary)
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == reference_encode(row.text or "")
        assert row.decoded == row.again == (row.text or "").encode()


def test_passthrough_text_preserves_nulls_and_invalid_utf8(spark):
    # The invalid bytes are synthetic test data.
    docs = frame(spark, "raw binary", [(b"a\xffb",), (None,), (b"",)]).selectExpr(
        "string(raw) AS text"
    )
    encoded_df = encode_texts(docs, load_vocabulary(), keep=["text"], round_trip=True)
    actual = dict(encoded_df.selectExpr("binary(text)", "decoded").collect())
    assert actual == {b"a\xffb": "a\ufffdb".encode(), None: b"", b"": b""}


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = frame(
        spark,
        "ids array<int>",
        [([],), ([64, 65],), (None,), ([64, None],), ([-1],), ([50_256],)],
    )
    assert [
        row[0] for row in ids_df.select(decode_ids("ids", load_vocabulary())).collect()
    ] == [b"", b"ab", *[None] * 4]
