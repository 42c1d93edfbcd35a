"""Byte-level BPE for whole texts: fast encoding of words, and exact joining of separately encoded parts.

A text cut before a space that a visible character follows has the same tokens as the whole, so
words are encoded once and looked up afterwards.  Parts cut anywhere else are joined by encoding a
window around the cut again, wider and wider, until both ends of the window agree with what the
parts had.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.staging import staged

#: How byte-level vocabularies of this family part a text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer texts are encoded in leaves of this many characters, in parallel.
LEAF_CHARS = 1 << 15
#: Words that a worker's lookup table holds at most (about 200 bytes each); others are encoded each time.
CACHED_WORDS = 250_000
#: Tokens that a window must share with the parts at each end.
AGREEING_TOKENS = 4
#: Unsplit pieces are encoded in runs of this many characters, then joined.
RUN_CHARS = 1 << 12

_SPACE_RUN = re.compile(r"[ \n](?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write visible Latin-1 characters as they are, and other bytes from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Tokenizer(dict):
    """Encodes and decodes; as a dict it maps a word to its ids with the space or line end before it."""

    def __init__(self, vocabulary: bytes) -> None:
        content = json.loads(vocabulary)
        byte_of = _byte_of_character()
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in token): n for token, n in content["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=self.special)
        by_id = {n: token for token, n in ranks.items()} | {n: s.encode() for s, n in self.special.items()}
        self.token_bytes = [by_id.get(n, b"") for n in range(max(by_id) + 1)]

    def _ids(self, text: str) -> np.ndarray:
        if len(text) <= 2 * RUN_CHARS or any(s in text for s in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4")
        middle = len(text) // 2
        return self.join(self._ids(text[:middle]), self._ids(text[middle:]))

    def __missing__(self, word: str) -> bytes:
        text = word if word[:1] == "\n" else " " + word
        ids = (array("I", self.encoding.encode_ordinary(text)) if len(text) <= RUN_CHARS else self._ids(text)).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text.  Strings of special tokens become those tokens."""
        if any(s in text for s in self.special):
            return self._ids(text)
        words = _WORD_START.split(text) if _SPACE_RUN.search(text) else text.replace("\n", " \n").split(" ")
        return np.frombuffer(self._ids(words[0]).tobytes() + b"".join(map(self.__getitem__, words[1:])), "<u4")

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that aren't UTF-8 become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def _is_cut(self, ids: np.ndarray, at: int) -> bool:
        """Whether a window may begin or end before token ``at``: not inside a character or contraction."""
        return not 0 < at < len(ids) or (first := self.token_bytes[ids[at]][0]) & 0xC0 != 0x80 and first != ord("'")

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two adjacent texts as one, from the ids of each."""
        if not len(left) or not len(right):
            return np.concatenate([left, right])
        reach = 4 * AGREEING_TOKENS
        while True:
            begin, end = max(0, len(left) - reach), min(len(right), reach)
            while not self._is_cut(left, begin):
                begin -= 1
            while not self._is_cut(right, end):
                end += 1
            window = self.encoding.encode(self.decode(np.concatenate([left[begin:], right[:end]])), allowed_special="all")
            window = np.array(window, "<u4")
            k = AGREEING_TOKENS
            if ((begin == 0 or np.array_equal(window[:k], left[begin:][:k]))
                    and (end == len(right) or np.array_equal(window[-k:], right[:end][-k:]))):
                return np.concatenate([left[:begin], window, right[end:]])
            reach *= 2


class Vocabulary:
    """A vocabulary file.  Each worker makes one tokenizer of it, which goes when the broadcast does."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.content,)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer(self.content)


def tokenizer(vocabulary: Broadcast) -> Tokenizer:
    """This worker's tokenizer for a vocabulary that ``share_vocabulary`` sent."""
    return vocabulary.value.tokenizer


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a vocabulary file (tokenizers' JSON format, a MB or two) to the executors."""
    return spark.sparkContext.broadcast(Vocabulary(Path(path or default_vocabulary()).read_bytes()))


def _joined(tokens: Tokenizer, parts: list[np.ndarray]) -> np.ndarray:
    """Join adjacent parts in a tree: each half first, then both."""
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    return tokens.join(_joined(tokens, parts[:middle]), _joined(tokens, parts[middle:]))


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every row's whole text.

    The ids are those that the tokenizers library gives without adding special tokens; a special
    token's string in a text becomes that token.  Null and empty texts have no ids.  Texts over
    ``leaf_chars`` characters are cut into leaves, which are encoded wherever there is room and then
    joined.  Rows with null or repeated ids are kept apart.
    """
    vocabulary = share_vocabulary(docs.sparkSession, vocabulary_path)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        tokens = tokenizer(vocabulary)
        return pa.array([tokens.encode(text or "").tobytes() for text in texts.to_pylist()], pa.binary())

    @F.arrow_udf("binary")
    def joined(leaves: pa.Array) -> pa.Array:
        tokens = tokenizer(vocabulary)
        return pa.array([_joined(tokens, [np.frombuffer(leaf["ids"], "<u4") for leaf in row]).tobytes()
                         for row in leaves.to_pylist()], pa.binary())

    is_long = F.coalesce(F.length("text") > leaf_chars, F.lit(False))
    n_leaves = F.ceil(F.length("text") / leaf_chars).cast("int")
    cut = F.expr(f"substring(text, leaf * {leaf_chars} + 1, {leaf_chars})")
    leaves = (docs.where(is_long).select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
              .select("doc_id", "row", "text", F.explode(F.sequence(F.lit(0), n_leaves - 1)).alias("leaf"))
              .select("doc_id", "row", "leaf", cut.alias("text")))
    # Written first, so that the row numbers stay the same if a task runs again.
    parts = (staged(leaves, "text_leaves").repartition("row", "leaf")
             .select("doc_id", "row", F.struct("leaf", encoded("text").alias("ids")).alias("part")))
    whole = (parts.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list("part")).alias("parts"))
             .select("doc_id", joined("parts").alias("ids")))
    return docs.where(~is_long).select("doc_id", encoded("text").alias("ids")).unionByName(whole)


def decode_documents(encoded: DataFrame, vocabulary_path: str | None = None, into: str = "text") -> DataFrame:
    """Add the text of each row's ``ids``; null ids have a null text."""
    vocabulary = share_vocabulary(encoded.sparkSession, vocabulary_path)

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        tokens = tokenizer(vocabulary)
        return pa.array([None if x is None else tokens.decode(np.frombuffer(x, "<u4")) for x in ids.to_pylist()], pa.string())

    return encoded.withColumn(into, decoded("ids"))
