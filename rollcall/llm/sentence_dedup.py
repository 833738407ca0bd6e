"""Removal of passages that repeat across a corpus, by sliding spans of sentences.

From every sentence on, the shortest run of at least ``span`` consecutive sentences that holds
``min_words`` words is hashed, so that very short sentences don't match by chance. Runs are
grouped by hash over the whole corpus, and the first occurrence (smallest document, then
position) keeps its text; the sentences covered by any later occurrence are removed. Counting
partially before the shuffle lets a passage that fills a third of the corpus cross the network
once per task.

Long sentences count as several. They are cut after words that a hash picks, so the same
passage is cut alike wherever it stands, also when it begins or ends within a sentence.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.inputs import read_documents, settled

#: A sentence ends after closing punctuation and white space, or at a line break.
_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+(?!\s)[^.!?\n]*)*(?:[.!?]+[^\S\n]*\n*|\n+|$)")
_LONGEST_PART = 16
#: One word in so many ends a part of a long sentence.
_WORDS_PER_CUT = 8
_SPAN_BATCH = 200_000


@lru_cache(maxsize=300_000)
def _ends_part(word: str) -> bool:
    return zlib.crc32(word.strip().encode().lower()) % _WORDS_PER_CUT == 0


def _sentence_parts(words: list[str]) -> Iterator[str]:
    ends = [i for i, ends in enumerate(map(_ends_part, words), 1) if ends and i < len(words)]
    start = 0
    for end in [*ends, len(words)]:
        while end - start > _LONGEST_PART:
            yield " ".join(words[start : start + _LONGEST_PART]) + " "
            start += _LONGEST_PART
        if end == len(words):
            yield " ".join(words[start:])
        elif end - start > 1:
            yield " ".join(words[start:end]) + " "
            start = end


def sentences(text: str | None) -> list[str]:
    """Sentences, or parts of long ones, with their white space; joined, they give the text back."""
    found = []
    for sentence in _SENTENCE.findall(text or ""):
        if sentence.count(" ") > _LONGEST_PART:
            found += _sentence_parts(sentence.split(" "))
        else:
            found.append(sentence)
    return [s for s in found if s]


def sentence_runs(parts: list[str], span: int, min_words: int) -> Iterator[tuple[list[int], bytes]]:
    """``(sentence numbers, words)`` of the run that begins at each sentence, if it is long enough.

    Words are lower-cased in A-Z; parts without words belong to no run.
    """
    worded = [(i, w) for i, part in enumerate(parts) if (w := part.encode().lower().split())]
    end, held = 0, 0
    for start, (_, words) in enumerate(worded):
        while end < len(worded) and (end < start + span or held < min_words):
            held += len(worded[end][1])
            end += 1
        if end < start + span or held < min_words:
            return
        yield [i for i, _ in worded[start:end]], b"\n".join(b" ".join(w) for _, w in worded[start:end])
        held -= len(words)


def _span_batches(span: int, min_words: int):
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, first, hashes = [], [], []
            for i, text in enumerate(b.column("text")):
                for run, words in sentence_runs(sentences(text.as_py()), span, min_words):
                    rows.append(i)
                    first.append(run[0])
                    hashes.append(xxhash.xxh3_64_intdigest(words) - (1 << 63))
                if len(rows) >= _SPAN_BATCH or i == b.num_rows - 1:
                    ids = b.column("doc_id").take(pa.array(rows, pa.int64()))
                    yield pa.record_batch(
                        [ids, pa.array(first, pa.int32()), pa.array(hashes, pa.int64())], names=["doc_id", "at", "hash"]
                    )
                    rows, first, hashes = [], [], []

    return spans


def cut_runs(text: str | None, starts: set[int], span: int, min_words: int) -> tuple[str | None, int, int]:
    """The text without the runs that begin at ``starts``; its sentences, and how many went."""
    parts = sentences(text)
    total = sum(1 for p in parts if p.strip())
    if not starts:
        return text, total, 0
    gone = {i for run, _ in sentence_runs(parts, span, min_words) if run[0] in starts for i in run}
    return "".join(p for i, p in enumerate(parts) if i not in gone), total, len(gone)


def _cut_batches(span: int, min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = zip(b.column("text"), b.column("starts"), strict=True)
            cuts = [cut_runs(t.as_py(), set(s.as_py() or ()), span, min_words) for t, s in rows]
            columns = [pa.array([c[k] for c in cuts], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
            yield pa.record_batch([b.column("doc_id"), *columns], names=["doc_id", "text", "n_sentences", "n_removed"])

    return cut


def remove_repeated_spans(documents: DataFrame, span: int = 2, min_words: int = 20) -> DataFrame:
    """``(doc_id, text, n_sentences, n_removed)``: every document with what is left of it.

    Sentences compare by their words, lower-cased in A-Z; lines without words are no
    sentences and stay. A document with fewer sentences or words than a run is never changed, and
    a NULL text stays NULL. Ids are expected to be unique: rows that share an id also share
    their removals. A NULL id orders first and its text is left as it is.
    """
    spans = settled(
        documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            _span_batches(span, min_words), "doc_id bigint, at int, hash bigint"
        )
    )
    place = F.struct("doc_id", "at")
    repeated = spans.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    later = (
        spans.join(settled(repeated.select("hash", "first")), "hash")
        .where(place != F.col("first"))
        .groupBy("doc_id")
        .agg(F.collect_set("at").alias("starts"))
    )
    rows = documents.select(F.col("doc_id").cast("bigint"), "text").join(later, "doc_id", "left")
    return rows.mapInArrow(_cut_batches(span, min_words), "doc_id bigint, text string, n_sentences bigint, n_removed bigint")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored corpus without the sentences that an earlier document already has."""
    return remove_repeated_spans(read_documents(spark, folder))
