import os

from carebeam.llm.token_counts import TOKENIZER_FILE, TokenCounter, count_tokens, load_tokenizer, whole_tokens

# Made up for the test: contractions, marks, runs of spaces, special strings and rare letters.
TEXTS = [
    "It's we'll THEY'RE  x\n\n y\t z ",
    "<|endoftext|> in the middle <|endoftext|><|endoftext|>",
    "naïve café — 12345 ½ Ⅷ 東京 привет 🤖🤖",
    "՘₏꟎ and \U0001e900 a\x85b\x1cc",
    "a" * 5000,
    " " * 5000 + "x",
    "<|endoftext",
]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_counts_equal_the_tokenizer():
    tokenizer = load_tokenizer(tokenizer_path())
    counter = TokenCounter(tokenizer.to_str(), whole_tokens(tokenizer))
    for text in TEXTS:
        assert counter(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_whole_tokens_encode_to_one_token():
    tokenizer = load_tokenizer(tokenizer_path())
    whole = whole_tokens(tokenizer)
    assert len(whole) > 40_000
    assert all(len(tokenizer.encode(w).ids) == 1 for w in whole[::97])


def test_null_empty_and_repeated_texts(spark):
    docs = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (3, "hello world", 0), (3, "hello world", 0), (4, "é", 0)],
        "doc_id long, text string, n_tokens int",
    )
    rows = sorted(tuple(r) for r in count_tokens(docs, tokenizer_path(), limit=1).collect())
    assert rows == [(1, 0, 0, False), (2, 0, 0, False), (3, 11, 2, True), (3, 11, 2, True), (4, 2, 1, False)]
    assert count_tokens(docs.limit(0), tokenizer_path()).count() == 0
