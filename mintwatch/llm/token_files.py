"""Token ids of documents in compressed, checksummed files.

A row of a token file is a segment: some documents in id order, the number of
ids of each, and their ids in coded blocks (see ``id_coder``). A document is
never split over segments.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mintwatch.llm.id_coder import ABREAST, BLOCK, decode_blocks, encode_blocks

_SEGMENT_IDS = ABREAST * BLOCK
_KEPT_PIECES = 500_000
# Texts that are split together, pieces that the tokenizer gets in one call (what it returns takes
# far more memory than the ids), and plain words in one text of such a call.
_TEXTS, _PIECES_AT_ONCE, _WORDS_IN_TEXT = 4096, 1024, 64
# Punctuation that is cut off the end of a word of letters and digits.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Steps of a tokenizer's normalizer that change no small ASCII letter and no single space.
_KEEP_SMALL = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase"}
_JOIN_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_FILES = ("part int, segment int, doc_ids array<long>, lengths array<long>, n_ids long,"
          " sums array<long>, blocks array<binary>")


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces' ids.

    This gives a tokenizer's own result if it drops white space and never
    joins a word with the punctuation after it. Any other tokenizer gets whole
    texts. Letters that a tokenizer turns into a letter and a mark are an
    exception: it joins the mark with punctuation, so no cut follows them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.normalizer = self.tokenizer.normalizer
        self.forget()
        composed = [c for c in map(chr, range(0x20000))
                    if c.isalnum() and len(normalize("NFKD", c.lower())) > 1]
        stop = self._ids(["."])[0]
        joined = [c for c, alone, before in zip(
            composed, self._ids(composed), self._ids([c + "." for c in composed]), strict=True)
            if before != alone + stop]
        self.joined = pa.array(joined, pa.string())
        probe = "One two, three!\n\tFour*** five."
        self.by_piece = self._ids([probe])[0] == b"".join(self._ids(
            ["One", "two", ",", "three", "!", "Four", "***", "five", "."]))
        # Whether capital letters have the ids of small ones.
        self.folds = self._ids([ascii_uppercase, "One"]) == self._ids([ascii_lowercase, "one"])
        with open(path, encoding="utf-8") as file:
            normalizer = json.load(file)["normalizer"] or {"type": "Sequence", "normalizers": []}
        # Whether small ASCII letters and spaces are left as they are before words are split.
        self.keeps_small = all(
            step["type"] in _KEEP_SMALL or step.items() >= _JOIN_SPACES.items()
            for step in normalizer.get("normalizers", [normalizer]))
        # Ids that end a word, if the tokenizer marks them and drops no letter that it doesn't know.
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix and self._ids(["\U00010330"])[0]:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _ids(self, texts: list[str], at_once: int = _PIECES_AT_ONCE) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for i in range(0, len(texts), at_once)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + at_once],
                                                          add_special_tokens=False)]

    def _word_ids(self, words: pa.Array) -> list[bytes]:
        """Ids of words of letters, many of which the tokenizer gets as one text.

        Each word has an id that ends it. If there are as many of these as
        words, they tell the words apart; otherwise the words go one by one.
        """
        groups = pa.ListArray.from_arrays([*range(0, len(words), _WORDS_IN_TEXT), len(words)], words)
        joined = self._ids(pc.binary_join(groups, " ").to_pylist(), _PIECES_AT_ONCE // _WORDS_IN_TEXT)
        found = []
        for group, ids in zip(groups, joined, strict=True):
            ends = (np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) * 4 + 4).tolist()
            if len(ends) == len(group) and ends[-1] == len(ids):
                found += [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            else:
                found += self._ids(group.as_py())
        return found

    def _small_ids(self, words: pa.Array) -> list[bytes]:
        """Ids of words of small ASCII letters, which need no normalizing."""
        if not self.keeps_small:
            return self._word_ids(words)
        try:
            self.tokenizer.normalizer = None
            return self._word_ids(words)
        finally:
            self.tokenizer.normalizer = self.normalizer

    def forget(self) -> None:
        """Drops the known pieces, which take memory."""
        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Ids of distinct pieces; those not known yet go to the tokenizer."""
        if len(self.known) > _KEPT_PIECES:
            self.forget()
        new = pieces.filter(pc.invert(pc.is_in(pieces, self.known)))
        letters = pc.utf8_is_alpha(new)
        small = pc.and_(letters, pc.and_(pc.string_is_ascii(new), pc.ascii_is_lower(new)))
        small, words, others = (
            new.filter(k) for k in (small, pc.and_not(letters, small), pc.invert(letters)))
        ids = self._small_ids(small) + self._word_ids(words) + self._ids(others.to_pylist())
        self.known = pa.concat_arrays([self.known, small, words, others])
        self.known_ids = pa.concat_arrays([self.known_ids, pa.array(ids, pa.large_binary())])
        return self.known_ids.take(pc.index_in(pieces, self.known))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if not self.by_piece:
            return self._ids(texts)
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        places = split.values.dictionary_encode()
        words = places.dictionary
        stems = pc.ascii_rtrim(words, _MARKS)
        cut = pc.and_not(pc.utf8_is_alnum(stems),
                         pc.is_in(pc.utf8_slice_codeunits(stems, -1), self.joined))
        marks = pc.replace_substring_regex(pc.if_else(cut, words, ""), f"^[^{re.escape(_MARKS)}]+", "")
        stems = pc.if_else(cut, stems, words)
        if self.folds:
            stems = pc.if_else(pc.utf8_is_alpha(stems), pc.ascii_lower(stems), stems)
        pieces = pa.concat_arrays([stems, marks]).dictionary_encode()
        ids = self._piece_ids(pieces.dictionary).take(pieces.indices)
        ids = pc.binary_join_element_wise(ids[:len(words)], ids[len(words):],
                                          pa.scalar(b"", pa.large_binary())).take(places.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in pairwise(ends)]


@cache
def _encoder(path: str) -> PieceEncoder:
    # Spark runs a task on each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text and writes the files in ascending id order.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Special tokens are not added, but ``end_id`` ends each document, also NULL
    and empty ones. A NULL id comes first; rows of one id are in the order of
    a hash of their text.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, count, ids, held = TaskContext.get().partitionId(), 0, [], []

        def packed() -> pa.RecordBatch:
            lengths = [len(h) // 4 for h in held]
            blocks, sums = encode_blocks(np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([count], pa.int32()),
                 pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([sum(lengths)], pa.int64()), pa.array([sums], pa.list_(pa.int64())),
                 pa.array([blocks], pa.list_(pa.binary()))],
                ["part", "segment", "doc_ids", "lengths", "n_ids", "sums", "blocks"])

        size = 0
        for batch in (b.slice(i, _TEXTS) for b in batches for i in range(0, b.num_rows, _TEXTS)):
            texts = encoder.encode([t.as_py() or "" for t in batch.column("text")])
            for key, encoded in zip(batch.column("id"), texts, strict=True):
                ids.append(key.as_py())
                held.append(encoded + end)
                size += len(held[-1]) // 4
                if size >= _SEGMENT_IDS:
                    yield packed()
                    count, ids, held, size = count + 1, [], [], 0
        # The process may go on to other tasks, which need the memory.
        encoder.forget()
        if held:
            yield packed()

    ordered = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    keys = ["id", F.xxhash64("text")]
    (ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .mapInArrow(segments, _FILES).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decodes the files: a row per document with its place and checksum.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` of the ids as little-endian unsigned 32-bit integers. A
    block that doesn't match its own checksum fails the job.
    """
    files = spark.read.schema(_FILES).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before_part = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1))
    offsets = (files.select("part", "segment", "n_ids").withColumn("before", before)
               .join(parts.withColumn("part_start", before_part), "part")
               .select("part", "segment", (F.coalesce("before", F.lit(0))
                                           + F.coalesce("part_start", F.lit(0))).alias("offset")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, segment, doc_ids, lengths, total, sums, blocks = (
                    column[row].as_py() for column in batch.columns)
                ids = decode_blocks(blocks, sums, total)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ends), pa.int32()),
                     pa.array([segment] * len(ends), pa.int32()), pa.array(doc_ids, pa.int64()),
                     pa.array(ends - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array([zlib.crc32(ids[b - n:b]) for b, n in zip(ends, lengths, strict=True)],
                              pa.int64())],
                    ["part", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"])

    return (files.mapInArrow(documents, "part int, segment int, doc_id long, inside long,"
                                        " n_tokens long, ids_crc32 long")
            .join(offsets, ["part", "segment"])
            .select("doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens",
                    "ids_crc32"))
