"""Byte-level BPE encoding and decoding over Arrow batches.

A vocabulary is shipped to the executors as the JSON text of a ``tokenizers``
tokenizer, read once on Spark's driver, so executors need no local files.

Byte-level vocabularies spell tokens in stand-in characters, one per byte.
Texts are cut by the split pattern and each cut is encoded by the
``tokenizers`` library.  Words repeat, so a worker remembers the ids of the
words it has met, up to a fixed amount of memory, and most of a text costs one
dictionary access per word.

Ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import struct
import sys

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Memory (bytes) for the words that one worker remembers before it starts afresh, and the longest one it remembers.
REMEMBERED = 200_000_000
LONGEST_REMEMBERED = 64
# What the dictionary itself takes for a word, about.
ENTRY = 100


def byte_characters() -> list[str]:
    """The stand-in character of each byte: itself if it prints, else the next one from U+0100."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(spare)) for b in range(256)]


def spec_from_ranks(path: str) -> str:
    """Tokenizer JSON for a rank file (a base64 token and its rank per line).

    Every split of a token into two known tokens becomes a merge of that
    token's rank, which is how ranks are merged by definition.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    chars = byte_characters()
    spelled = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = [
        (spelled[token[:cut]], spelled[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    made = Tokenizer(models.BPE(vocab={spelled[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return made.to_str()


def spec_from_json(path: str) -> str:
    """Tokenizer JSON as stored in a file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# A cut never runs on from other text into a space, so a text may be taken apart
# before each space, except within these runs of white space.
LONG_WHITE = re.compile(r"\s{3}|\s\s\Z")


class Codec:
    """Encodes texts to packed ids and decodes them, for one vocabulary."""

    def __init__(self, spec: str):
        chars = byte_characters()
        tokenizer = Tokenizer.from_str(spec)
        self.tokenize = tokenizer.model.tokenize
        self.char_of_byte = dict(enumerate(chars))
        # Python's \s also takes the separators U+001C to U+001F, which are not white space.
        white = SPLIT_PATTERN.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")
        self.cuts = regex.compile(white).findall
        self.known: dict[str, bytes] = {}
        self.taken = 0  # bytes
        of_char = {c: b for b, c in enumerate(chars)}
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if all(c in of_char for c in token):
                self.token_bytes[i] = bytes(of_char[c] for c in token)
        self.lengths = np.array([len(t) for t in self.token_bytes], dtype=np.int64)

    def learn(self, chunk: str) -> bytes:
        """Encode a chunk not seen before: each cut in stand-in characters, by the library."""
        ids = []
        for cut in self.cuts(chunk):
            ids += [t.id for t in self.tokenize(cut.encode().decode("latin-1").translate(self.char_of_byte))]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= LONGEST_REMEMBERED:  # longer ones, such as texts without spaces, hardly come again
            self.taken += sys.getsizeof(chunk) + sys.getsizeof(packed) + ENTRY
            if self.taken > REMEMBERED:
                self.known.clear()
                self.taken = 0
            self.known[chunk] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Packed ids of ``text``; a null text is encoded as an empty one."""
        if not text:
            return b""
        if "\0" in text or LONG_WHITE.search(text):
            chunks = self.cuts(text)
        else:
            chunks = text.replace(" ", "\0 ").split("\0")
        known = self.known.get
        return b"".join([known(c) or (self.learn(c) if c else b"") for c in chunks])

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that packed ``ids`` stand for.

        A character may be split over several tokens, so any single token, or
        a part of a text's ids, can be invalid UTF-8; the whole is the text.
        """
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))

    def offsets(self, text: str | None, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token in ``text`` and the one after its last.

        Tokens that share a split character all cover it.
        """
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        char_of_byte = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[np.frombuffer(ids, dtype="<u4")])
        starts = ends - self.lengths[np.frombuffer(ids, dtype="<u4")]
        return char_of_byte[starts], char_of_byte[ends - 1] + 1


@functools.lru_cache(maxsize=2)
def _codec(spec: str) -> Codec:
    return Codec(spec)


def codec_of(shipped) -> Codec:
    """The worker's codec for a broadcast tokenizer JSON, built once per worker process."""
    return _codec(shipped.value)


def encode(text: Column, spark: SparkSession, spec: str) -> Column:
    """Packed ids of each text (binary).  Null texts count as empty; an empty text has no ids."""
    shipped = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("binary")
    def packed_ids(texts: pa.Array) -> pa.Array:
        codec = codec_of(shipped)
        return pa.array([codec.encode(t.as_py()) for t in texts], pa.binary())

    return packed_ids(text)


def token_offsets(text: Column, ids: Column, spark: SparkSession, spec: str) -> Column:
    """Character range of each token: struct of two integer lists, ``start`` and ``end``."""
    shipped = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("start array<int>, end array<int>")
    def ranges(texts: pa.Array, packed: pa.Array) -> pa.Array:
        codec = codec_of(shipped)
        both = [codec.offsets(t.as_py(), i.as_py()) for t, i in zip(texts, packed)]
        lists = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array([x[k] for x in both], lists) for k in (0, 1)], ["start", "end"])

    return ranges(text, ids)


def decode(ids: Column, spark: SparkSession, spec: str) -> Column:
    """The bytes (binary) that packed ids stand for; null ids give empty bytes."""
    shipped = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("binary")
    def text_bytes(packed: pa.Array) -> pa.Array:
        codec = codec_of(shipped)
        return pa.array([codec.decode(i.as_py()) for i in packed], pa.binary())

    return text_bytes(ids)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    spec = spec_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    ids = documents.select("doc_id", encode(F.col("text"), spark, spec).alias("ids"))
    both = ids.select("doc_id", "ids", decode(F.col("ids"), spark, spec).alias("decoded"))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
