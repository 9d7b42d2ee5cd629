"""Mining word sequences that belong together.

Tasks count the phrases of the texts they read and send the counts on in blocks,
dealt by the phrase, where equal phrases are added up. A phrase held by many
texts adds one count per task, so none is one task's work. Everything else comes
from the same table: counts of a phrase's parts, and the largest count among its
extensions.

A phrase is at most as frequent as its parts, so phrases grow word by word: a
sequence is counted only where both its parts without the last and without the
first word are frequent, which tasks look up in a map of fixed size.

Most pairs of frequent words are rare, and there are almost as many of them as
there are words. They are first counted by hash alone, packed into arrays. Only
stretches of texts in which every pair may be frequent are read on, and all
phrases are counted there by their words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.llm.key_maps import key_map, may_exist
from carebeam.llm.shared_keys import gram_hashes, key_hashes
from carebeam.llm.texts import as_bytes, record_batch
from carebeam.operators.store import materialize
from carebeam.sources.tables import read_table

LONGEST = 5
LEAST_COUNT = 100
# A phrase goes when a longer one covers this share of its occurrences, in percent.
COVERED = 100
BEST = 2000
UNKNOWN_LANGUAGE = "und"

PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]+")
# Stands for a piece's end among the words; no word holds this character.
END = b"."

# Phrases, and hashes of pairs, that a task holds before it hands their counts on.
HELD_PHRASES, HELD_PAIRS = 500_000, 2_000_000
# Parts of a language's phrases, and of all hashes of pairs, by which they are dealt out.
PARTS_BITS = 10
# Bits of a pair's hash that are kept besides those of its part.
KEPT_BITS = 32

BLOCKS = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("phrases", pa.string()), ("counts", pa.list_(pa.int64()))])
PAIRS = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
TEXTS = pa.schema([("lang", pa.string()), ("text", pa.string())])
KEYS = pa.schema([("key", pa.int64())])


def piece_words(text: bytes | None) -> list[bytes]:
    """The words of a text in lower case, with ``END`` wherever a piece ends."""
    return PIECE_END.sub(b" . ", text.lower()).split() if text else []


def phrase_keys(lang: str, words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash for each run of ``length`` words of a language."""
    return gram_hashes(key_hashes(words), length) ^ key_hashes([lang.encode()])


def frequent_map(phrases: DataFrame, length: int) -> Broadcast:
    """The map of ``phrases`` (``lang``, ``phrase``) of ``length`` words."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)))
            found = [phrase_keys(lang, phrase.split(), length) for lang, phrase in rows]
            yield record_batch(KEYS, np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))

    return key_map(phrases.select("lang", "phrase").mapInArrow(keys, "key long"))


def frequent_runs(lang: str, words: list[bytes], length: int, known: Broadcast) -> np.ndarray:
    """For each run of ``length`` words whether it lies in one piece and may be frequent."""
    ends = np.cumsum([0] + [word == END for word in words])
    return may_exist(known, phrase_keys(lang, words, length)) & (ends[length:] == ends[:-length])


def frequent_pairs(texts: DataFrame, known: Broadcast, least: int) -> Broadcast:
    """The map of all pairs of words with ``least`` occurrences or more in ``texts``.

    ``known`` is the map of frequent words. Pairs are told apart by a part of
    their hash, so a few rare ones may be in the map too.
    """
    shift = np.uint64(64 - PARTS_BITS - KEPT_BITS)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held) >> shift, return_counts=True)
        parts = (keys >> np.uint64(KEPT_BITS)).astype(np.int32)
        keys, counts = keys.astype(np.uint32), counts.astype(np.uint32)
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)] if len(parts) else []
        runs = list(zip(edges, edges[1:]))
        return record_batch(
            PAIRS, [parts[a] for a, _ in runs], [keys[a:b].tobytes() for a, b in runs], [counts[a:b].tobytes() for a, b in runs]
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                hashes, language = key_hashes(piece_words(text)), key_hashes([lang.encode()])
                frequent = may_exist(known, gram_hashes(hashes, 1) ^ language)
                held.append((gram_hashes(hashes, 2) ^ language)[frequent[:-1] & frequent[1:]])
                size += len(held[-1])
                if size > HELD_PAIRS:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def add_up(table: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(table.column(name).to_pylist()), np.uint32) for name in ("keys", "counts"))
        order = np.argsort(keys)
        keys = keys[order]
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        found = keys[firsts][np.add.reduceat(counts[order], firsts, dtype=np.int64) >= least].astype(np.uint64)
        part = np.uint64(table.column("part")[0].as_py())
        return pa.Table.from_batches([record_batch(KEYS, (((part << np.uint64(KEPT_BITS)) | found) << shift).view(np.int64))])

    pairs = texts.mapInArrow(pack, "part int, keys binary, counts binary")
    return key_map(pairs.groupBy("part").applyInArrow(add_up, "key long"))


def stretches(texts: DataFrame, known: Broadcast) -> DataFrame:
    """``texts`` cut down to stretches of two words or more in which every pair may be frequent."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, left = [], []
            for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                words = piece_words(text)
                if len(words) < 2:
                    continue
                pairs = np.concatenate([[False], frequent_runs(lang, words, 2, known), [False]])
                edges = np.flatnonzero(pairs[1:] != pairs[:-1]).tolist()
                found = [b" ".join(words[a : b + 1]) for a, b in zip(edges[::2], edges[1::2])]
                if found:
                    langs.append(lang)
                    left.append(b" . ".join(found))
            yield record_batch(TEXTS, langs, pa.array(left, pa.binary()).cast(pa.string()))

    return texts.mapInArrow(cut, "lang string, text string")


def phrase_counts(texts: DataFrame, length: int, known: Broadcast | None = None) -> DataFrame:
    """How often phrases of ``length`` words occur: ``lang``, ``phrase``, ``n``.

    Phrases of two words or more are counted where both their parts of one word
    less are in the map ``known``.
    """

    def packed(lang: str, counted: Counter) -> pa.RecordBatch:
        held = defaultdict(lambda: ([], []))
        for phrase, n in counted.items():
            phrases, counts = held[zlib.crc32(phrase) >> (32 - PARTS_BITS)]
            phrases.append(phrase)
            counts.append(n)
        joined = pa.array([END.join(phrases) for phrases, _ in held.values()], pa.binary()).cast(pa.string())
        return record_batch(BLOCKS, [lang] * len(held), list(held), joined, [counts for _, counts in held.values()])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                words, counted = piece_words(text), counts[lang]
                if length == 1:
                    counted.update(words)
                    counted.pop(END, None)
                elif len(words) >= length:
                    parts = frequent_runs(lang, words, length - 1, known)
                    # Where both parts lie in one piece, so does the whole.
                    starts = np.flatnonzero(parts[:-1] & parts[1:]).tolist()
                    counted.update([b" ".join(words[i : i + length]) for i in starts])
                if sum(map(len, counts.values())) > HELD_PHRASES:
                    for held in counts.items():
                        yield packed(*held)
                    counts.clear()
        for held in counts.items():
            yield packed(*held)

    blocks = texts.mapInArrow(count, "lang string, part int, phrases string, counts array<long>")
    # Whole blocks are shuffled; their counts are added up where they arrive.
    cells = blocks.repartition("lang", "part").select(
        "lang", "part", F.explode(F.arrays_zip(F.split("phrases", "[.]").alias("phrase"), "counts")).alias("cell")
    )
    added = cells.groupBy("lang", "part", F.col("cell.phrase").alias("phrase")).agg(F.sum("cell.counts").alias("n"))
    return added.drop("part")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words with ``least`` occurrences or more, and all words per language.

    The first table has ``lang``, ``phrase``, ``length`` and ``n``; the second
    ``lang`` and ``total``.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    words = materialize(phrase_counts(texts, 1), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    found, level = None, words
    for length in range(1, longest + 1):
        if length > 1:
            known = frequent_map(level, length - 1)
            if length == 2:
                texts = materialize(stretches(texts, frequent_pairs(texts, known, least)), "frequent-stretches")
            level = phrase_counts(texts, length, known)
        level = level.where(F.col("n") >= least).select("lang", "phrase", F.lit(length).alias("length"), "n")
        level = materialize(level, "phrases")
        found = level if found is None else found.unionByName(level)
    return found, totals


def _scored(phrases: DataFrame, found: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with the counts and score of their weakest cut."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "n", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    first = F.array_join(F.slice("words", F.lit(1), F.col("k")), " ")
    rest = F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")
    parts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", first.alias("first"), rest.alias("rest"))
    left = found.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = found.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    counted = parts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(F.broadcast(totals), "lang")
    # Decimals of 38 digits hold the products exactly; their whole quotient fits a long.
    score = F.expr("(1000 * CAST(a AS DECIMAL(18, 0)) * CAST(total AS DECIMAL(16, 0))) DIV (CAST(l AS DECIMAL(18, 0)) * r)")
    return (
        counted.withColumn("score", score)
        .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def collocations(
    docs: DataFrame,
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    covered: int = COVERED,
    best: int = BEST,
) -> DataFrame:
    """The ``best`` phrases of each language in ``docs`` (``lang``, ``text``), by how far their parts attract each other.

    A phrase has 2 to ``longest`` words and ``a`` occurrences inside pieces,
    ``least`` or more. Cut in two parts with ``l`` and ``r`` occurrences it
    scores 1000 a n / (l r), rounded down, ``n`` being all words of the
    language; its lowest-scoring cut counts, the first of equals. Phrases with
    ``covered`` percent or more of their occurrences inside a longer phrase are
    left out. Any such longer phrase has a part of one word more than the
    phrase which is as frequent or more, so only those are looked at.

    Texts are read in lower case (A-Z) and end a piece at ``. , ; : ! ?`` and
    line breaks. Null and empty texts have no words, a null language is
    ``und``, repeated rows count again, and ties go by count and phrase. Other
    columns are ignored. An empty table gives an empty result.
    """
    found, totals = frequent_phrases(docs, longest, least)
    without_last = F.expr("substring_index(phrase, ' ', length - 1)")
    after = found.where("length > 2").groupBy("lang", without_last.alias("phrase")).agg(F.max("n").alias("longer"))
    without_first = F.expr("substring_index(phrase, ' ', 1 - length)")
    before = found.where("length > 2").groupBy("lang", without_first.alias("phrase")).agg(F.max("n").alias("longer"))
    longer = after.unionByName(before).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = (
        found.where("length > 1")
        .join(longer, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("n")))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _scored(own, found, totals).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of each language over all documents."""
    return collocations(read_table(spark, folder, "documents").select("lang", "text"))
