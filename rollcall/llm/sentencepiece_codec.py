"""Encoding and decoding with a SentencePiece vocabulary.

An Aho-Corasick automaton over the pieces reads a text once. At every position it reports all
pieces that end there (the output links), and each relaxes the best score reachable at that
position, so the segmentation with the highest total piece score falls out of a single pass.
Characters that no piece covers are spelled in byte pieces.

Where no piece of the vocabulary can reach across, such as between a word and the punctuation or
space after it, the parts of a text are independent: a task encodes each distinct part once and
remembers it.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.inputs import read_documents, tokenizer_file

#: SentencePiece writes a space as this character.
SPACE = "▁"
#: Ways to cut a text, from fine to none; the first that cuts no piece of a vocabulary is safe.
_CUTS = [
    re.compile(rf"{SPACE}*[^\W\d_²]+|\n+|{SPACE}*(?:(?![\n{SPACE}])[\W\d_²])+[^\W\d_²]*|{SPACE}+"),
    re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"),
    re.compile(r"(?s).+"),
]
_REMEMBERED = 700_000
#: A character without a piece scores this much below the worst piece.
_UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Pieces as ``(text, score)`` by id; ``byte_ids`` spells the bytes 0 to 255."""

    pieces: dict[int, tuple[str, float]]
    byte_ids: list[int]
    _known: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        for i, (text, score) in self.pieces.items():
            self._automaton.add_word(text, (len(text), score, i))
        self._automaton.make_automaton()
        texts = [t for t, _ in self.pieces.values()]
        self._parts = next(cut for cut in _CUTS if all(len(cut.findall(t)) == 1 for t in texts))
        self._letters = {t for t in texts if len(t) == 1}
        self._unknown = min((s for _, s in self.pieces.values()), default=0.0) - _UNKNOWN_PENALTY
        self._bytes = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self._texts = {i: t.encode() for i, (t, _) in self.pieces.items()} | self._bytes

    def segment(self, part: str) -> list[int]:
        """Ids with the highest total score; of equal scores, the longest last piece wins."""
        matches = self._automaton.iter(part)
        if not self._letters.issuperset(part):
            spelled = [(at, (1, self._unknown, -1)) for at, c in enumerate(part) if c not in self._letters]
            matches = sorted([*matches, *spelled], key=lambda m: m[0])
        best = [0.0] + [-math.inf] * len(part)
        last: list[tuple[int, int]] = [(0, 0)] * (len(part) + 1)
        for at, (length, score, i) in matches:
            total = best[at + 1 - length] + score
            if total > best[at + 1]:
                best[at + 1], last[at + 1] = total, (length, i)
        ids: list[int] = []
        end = len(part)
        while end:
            length, i = last[end]
            ids += [i] if i >= 0 else [self.byte_ids[b] for b in reversed(part[end - 1].encode())]
            end -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as 32-bit integers."""
        if not text:
            return np.zeros(0, np.int32)
        parts = self._parts.findall(SPACE + text.replace(" ", SPACE))
        known = self._known
        if len(known) > _REMEMBERED:
            known.clear()
        for part in set(parts).difference(known):
            known[part] = array("i", self.segment(part)).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids, without the space that encoding put in front."""
        text = b"".join(map(self._texts.__getitem__, ids.tolist())).decode(errors="replace")
        return text.replace(SPACE, " ")[1:]


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece model file that has byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
    pieces = {i: (model.id_to_piece(i), model.get_score(i)) for i in ids if i not in special}
    return Vocabulary(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``documents``; a NULL or empty text has no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model_path)
        for b in batches:
            encoded = [vocabulary.encode(t.as_py() or "") for t in b.column("text")]
            ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            values = pa.array(np.concatenate([np.zeros(0, np.int32), *encoded]))
            yield pa.record_batch([b.column("doc_id"), pa.ListArray.from_arrays(ends, values)], names=["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, ids)``; NULL ids give an empty text.

    Gives back the encoded text, except that the character U+2581 comes back as a space.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model_path)
        for b in batches:
            texts = [vocabulary.decode(np.array(i.as_py() or (), np.int32)) for i in b.column("ids")]
            yield pa.record_batch([b.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, ids, n_tokens, text_sha256)`` of the stored corpus.

    The checksum is taken over the text decoded from the ids, so it can be held against the
    original.
    """
    path = tokenizer_file("piece_bpe_32k.model")

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(path)
        for b in batches:
            texts = [vocabulary.decode(i.values.to_numpy()) for i in b.column("ids")]
            yield pa.record_batch([b.column("doc_id"), b.column("ids"), pa.array(texts)], names=["doc_id", "ids", "text"])

    encoded = encode_documents(read_documents(spark, folder), path)
    decoded = encoded.mapInArrow(both, "doc_id bigint, ids array<int>, text string")
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("text", 256).alias("text_sha256"))
