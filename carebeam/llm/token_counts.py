"""Counting tokens of whole texts without encoding every word.

A byte-level BPE tokenizer first cuts a text into pieces (a word with its
leading space, a number, a run of marks) and then merges bytes inside each
piece. Many vocabulary entries come back as one token when they stand alone as
a piece. That is established once per tokenizer file, on the Spark driver, and
shipped as a set no larger than the vocabulary. Tasks count those pieces as
one token by a dictionary lookup and merge only the others, each distinct
piece once.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# How byte-level BPE vocabularies of this family cut text into pieces.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Distinct merged pieces a worker remembers before it starts afresh (about 100 MB).
REMEMBERED_PIECES = 1_000_000

COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


@functools.cache
def _newer_characters() -> re.Pattern:
    """Characters that Unicode 3.2 did not assign.

    Libraries built on different Unicode versions disagree on which of these
    are letters, so texts holding one are left to the tokenizer itself.
    """
    runs: list[list[int]] = []
    for code in range(0x80, 0x110000):
        if unicodedata.ucd_3_2_0.category(chr(code)) == "Cn":
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in runs) + "]")


def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer) -> list[str]:
    """Vocabulary strings that are one piece and encode to exactly one token."""
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    strings = [s for s in tokenizer.decode_batch([[i] for i in ids]) if s and "�" not in s]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded) if len(e.ids) == 1 and PIECES.findall(s) == [s]]


class PieceCounts(dict):
    """Tokens per piece: whole tokens are known, others are merged when first seen."""

    def __init__(self, whole: list[str], tokenizer) -> None:
        super().__init__(dict.fromkeys(whole, 1))
        self.whole = whole
        self.encode = functools.partial(tokenizer.encode, add_special_tokens=False)

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.whole) + REMEMBERED_PIECES:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[piece] = count = len(self.encode(piece).ids)
        return count


class TokenCounter:
    """Counts tokens exactly as the tokenizer's ``encode`` without added tokens.

    ``definition`` is the tokenizer's JSON text; special strings inside a text
    count as the special token, which is the library's default.
    """

    def __init__(self, definition: str, whole: list[str]) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.counts = PieceCounts(whole, self.tokenizer)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")

    def __call__(self, text: str) -> int:
        if self.special.search(text) or not text.isascii() and _newer_characters().search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.counts.__getitem__, PIECES.findall(text)))


@functools.lru_cache(maxsize=1)
def _worker_counter(definition: str, whole: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(definition, list(whole))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of each whole text, and whether it exceeds ``limit`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text has no bytes and no tokens. Repeated rows stay repeated. The
    tokenizer file is read on the Spark driver only.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer.to_str(), tuple(whole_tokens(tokenizer)))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(*shared.value)
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            sizes = [(len(t) if t.isascii() else len(t.encode()), counter(t)) for t in texts]
            n_bytes, n_tokens = zip(*sizes) if sizes else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                schema=COUNTS,
            )

    counted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token counts of every document, to size batches and find over-long texts."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, folder, "documents"), path)
