"""Byte-pair encoding and decoding with a vocabulary that marks word ends.

A word's encoding is found in one pass from left to right.  An automaton lists
the tokens that end at each position.  Exactly one of them can be the last token
of the prefix that ends there: the one that byte-pair merging keeps apart from
the last token before it.  Following these from the word's end gives the ids.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewise.llm.batches import each_slice
from lapsewise.llm.tables import read

WORD_END = "</w>"
KEPT_WORDS = 400_000  # encoded words that a worker remembers
NO_TOKEN = 1 << 20
# Up to here, and in common punctuation, Unicode versions agree on every character.
LAST_SETTLED = 0x377


def _settled_words() -> re.Pattern:
    """Contractions, runs of letters, single digits and runs of other characters."""
    kinds: dict[str, str] = {"L": "", "N": "", "Z": "\t-\r\x85"}
    for code in range(LAST_SETTLED + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind in kinds:
            kinds[kind] += chr(code)
    letters, digits, spaces = kinds.values()
    return re.compile(f"[{letters}]+|[{digits}]|'(?:[stmd]|re|ve|ll)|[^{letters}{digits}{spaces}]+")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Coder(dict):
    """Encodes and decodes texts; as a dictionary it maps words to their ids' bytes.

    Words are handled as strings of symbols: a character per byte, with 256 added
    to the one that ends the word."""

    def __init__(self, model: dict):
        self.names = {i: t for t, i in model["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        letters = _byte_letters()

        def symbols(token: str) -> str:
            ends = token.endswith(WORD_END) and token != WORD_END
            inner = "".join(chr(letters[c]) for c in (token.removesuffix(WORD_END) if ends else token))
            return inner[:-1] + chr(ord(inner[-1]) + 256) if ends else inner

        vocabulary = model["model"]["vocab"]
        self.ids = {symbols(t): i for t, i in vocabulary.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.ranks = {(symbols(a), symbols(b)): k for k, (a, b) in enumerate(pairs)}
        self.tokens = ahocorasick.Automaton()
        self.texts = {i: t for t, i in self.ids.items()}
        for token in {a + b for a, b in [*self.ranks, *((chr(i), "") for i in range(512))]} & self.ids.keys():
            self.tokens.add_word(token, (len(token), self.ids[token]))
        self.tokens.make_automaton()
        self.apart: dict[int, bool] = {}
        self.words, self.unsettled = _settled_words(), re.compile(f"[^\0-{chr(LAST_SETTLED)}\u2010-\u2027]")
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.splitter = Tokenizer.from_str(json.dumps(model))
        self.letters = letters

    def _merged(self, symbols: str) -> list[str]:
        """Plain byte-pair merging: the lowest ranked pair first, from the left."""
        parts = list(symbols)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens gives these two again."""
        pair = [self.texts[t] for t in (left, right) if t != NO_TOKEN]
        return self._merged("".join(pair)) == pair

    def __missing__(self, word: str) -> bytes:
        data, apart = word.encode(), self.apart
        symbols = data[:-1].decode("latin-1") + chr(data[-1] + 256)
        # Per position, the last token of the prefix that ends there, and its size.  Position -1 is the empty prefix.
        last, sizes, solved = [0] * len(symbols) + [NO_TOKEN << 20], [0] * len(symbols), -1
        for end, (size, token) in self.tokens.iter(symbols):
            if end != solved:
                pair = last[end - size] | token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self._stay_apart(pair >> 20, token)
                if fits:
                    last[end], sizes[end], solved = token << 20, size, end
        ids, end = [], len(symbols) - 1
        while end >= 0:
            ids.append(last[end] >> 20)
            end -= sizes[end]
        if len(self) > KEPT_WORDS:
            self.clear()
        if len(apart) > 2 * KEPT_WORDS:
            apart.clear()
        found = self[word] = array("I", ids[::-1]).tobytes()
        return found

    def _encoded(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        if self.unsettled.search(text):  # the vocabulary's library knows its own Unicode version
            text = self.splitter.normalizer.normalize_str(text)
            parts = self.splitter.pre_tokenizer.pre_tokenize_str(text)
            return b"".join(self[bytes(map(self.letters.__getitem__, part)).decode()] for part, _ in parts)
        return b"".join(map(self.__getitem__, self.words.findall(text.replace("Σ", "σ").lower())))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers.  Special tokens in the text keep their ids."""
        if not text:
            return b""
        if not self.marks or not self.marks.search(text):
            return self._encoded(text)
        return b"".join(array("I", [self.special[part]]).tobytes() if part in self.special else self._encoded(part)
                        for part in self.marks.split(text))

    def decode(self, ids: bytes) -> str:
        """The tokens as the vocabulary spells them, with a space between."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoded_ids(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each whole text, with two little-endian bytes per id.

    That is enough for vocabularies of up to 65,536 tokens; larger ones stop with an error."""
    return _encoded(documents, vocabulary, decode=False)


def encoded(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary, little-endian 32-bit) and ``decoded`` of each whole text.

    ``vocabulary`` is the path of a tokenizer file on the driver, which sends it
    to the workers.  Null and empty texts have no ids; repeated rows are encoded
    each time, and other columns are ignored."""
    return _encoded(documents, vocabulary, decode=True)


def _encoded(documents: DataFrame, vocabulary: str, decode: bool) -> DataFrame:
    model = json.loads(Path(vocabulary).read_text(encoding="utf-8"))
    # Each worker builds its tables once and keeps them beside the vocabulary.
    sent = documents.sparkSession.sparkContext.broadcast({"model": model})

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if "coder" not in sent.value:
            sent.value["coder"] = Coder(sent.value["model"])
        coder = sent.value["coder"]
        ids = [coder.encode(t) for t in batch.column("text").to_pylist()]
        if not decode:
            short = [np.frombuffer(i, "<u4").astype("<u2").tobytes() for i in ids]
            return pa.record_batch([batch.column("doc_id"), pa.array(short, pa.binary())], names=["doc_id", "ids"])
        return pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())],
                               names=["doc_id", "ids", "decoded"])

    if not decode and max(model["model"]["vocab"].values()) >= 1 << 16:
        raise ValueError("the vocabulary has ids that need more than two bytes")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(each_slice(work), "doc_id long, ids binary" + (", decoded string" if decode else ""))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of ``documents``, and digests of their ids and decoded texts.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    return encoded(read(spark, folder, "documents"), vocabulary or default_vocabulary()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
