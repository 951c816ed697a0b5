"""Exact token counts of texts of any length.

A long text is encoded in overlapping chunks.  A chunk's encoding can be
wrong near its ends, so neighbours are spliced at a boundary that both have
and that holds whatever surrounds it: a space after a character that is not
white space.  If an overlap has no such boundary it is widened.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cairn.sources.tables import read_table

CHUNK, OVERLAP = 1 << 18, 1 << 10
LIMIT = 1024
_PIECE = re.compile(r"(?<=\S) ")
_MEMO_ENTRIES, _MEMO_CHARS = 500_000, 64
_loaded: dict[str, "Encoder"] = {}


class Encoder:
    """Counts tokens between stable boundaries.

    The text between two boundaries has the same tokens wherever it stands,
    so counts of short pieces are remembered, up to a fixed number.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the machine already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo: dict[str, int] = {}

    def _encoded(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def pieces(self, chunk: str) -> tuple[list[str], list[int]]:
        """The chunk cut before each stable boundary, and the tokens of each part.

        All parts but the first begin with a space, which is left out.
        """
        parts = _PIECE.split(chunk)
        memo = self.memo
        new = [p for p in {*parts[1:]} if p not in memo]
        if new:
            counts = self._encoded([f" {p}" for p in new])
            if len(memo) + len(new) > _MEMO_ENTRIES:
                memo.clear()
                new = [*{*parts[1:]}]
                counts = self._encoded([f" {p}" for p in new])
            memo.update(zip(new, counts))
        found = self._encoded(parts[:1]) + [memo[p] for p in parts[1:]]
        for p in new:
            if len(p) > _MEMO_CHARS:
                del memo[p]
        return parts, found

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        if len(text) <= chunk:
            return sum(self.pieces(text)[1]) if text else 0

        def encode(start: int, size: int) -> tuple[np.ndarray, np.ndarray]:
            parts, counts = self.pieces(text[start : start + size])
            lengths = np.array([len(p) + 1 for p in parts])
            lengths[0] -= 1
            return start + np.cumsum([0, *lengths[:-1]]), np.array(counts)

        total, proven, end = 0, 0, chunk
        starts, counts = encode(0, chunk)
        while end < len(text):
            back, size = overlap, chunk
            while True:
                begin = max(proven, end - back)
                if begin == proven:
                    size = 2 * (end - begin)  # no boundary since the last splice: go on further
                next_starts, next_counts = encode(begin, size)
                known = next_starts if begin == proven else next_starts[1:]
                common = np.intersect1d(starts, known[known >= proven], assume_unique=True)
                if len(common):
                    break
                back *= 2
            splice = common[-1]
            total += int(counts[(starts >= proven) & (starts < splice)].sum())
            proven, starts, counts, end = splice, next_starts, next_counts, begin + size
        return total + int(counts[starts >= proven].sum())


def encoder(model: str) -> Encoder:
    """One encoder for each Python worker and vocabulary."""
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = Encoder(model)
    return _loaded[model]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file with a byte-level
    vocabulary; it is read once and sent to the tasks.  No special tokens are
    added; their strings inside a text count as the library treats them.
    Null and empty texts have 0 tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()
    model = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model.value)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            tokens = [own.count(t, chunk) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64()),
                pa.array([n > limit for n in tokens], pa.bool_()),
            ], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary.

    ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), os.path.join(folder, "byte_bpe_50k.json"))
