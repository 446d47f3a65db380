"""Token counts under a byte-pair vocabulary, without producing token ids."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as the vocabulary's splitter sees it; str.split() knows four more characters.
SPACES = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
SPLIT_EXTRAS = re.compile(r"[\x1c-\x1f]")
WORD_END = "</w>"
CACHED_WORDS = 400_000


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte value."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordCounts(dict):
    """Tokens per white-space-delimited string, worked out at the first look-up.

    The string is normalised and cut into pieces as the vocabulary file asks.  In
    each piece the adjacent pair of lowest rank merges until none is left, taken from
    a heap over a doubly linked list; every merge makes one symbol less.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b) in reversed(list(enumerate(merges)))}
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.pieces = regex.compile(steps[0]["pattern"]["Regex"])
        self.letters = byte_letters()
        self.known: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = len(self.special.findall(word)) if "<" in word else 0
        for part in self.special.split(word) if count else (word,):
            # Lower case letter by letter: str.lower() writes a final sigma differently.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in self.pieces.findall(part):
                n = self.known.get(piece)
                if n is None:
                    if len(self.known) >= CACHED_WORDS:
                        self.known.clear()
                    n = self.known[piece] = self.merged_length(piece)
                count += n
        self[word] = count
        return count

    def merged_length(self, piece: str) -> int:
        symbols = [self.letters[b] for b in piece.encode()]
        symbols[-1] += WORD_END
        n, ranks = len(symbols), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, pair) for i in range(n - 1)
                if (rank := ranks.get(pair := (symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        left = n
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            # A pair whose neighbour has changed since it was pushed is stale.
            if j >= n or symbols[i] is None or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i] += symbols[j]
            symbols[j] = None
            left -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (rank := ranks.get(pair := (symbols[a], symbols[b]))) is not None:
                    heapq.heappush(heap, (rank, a, pair))
        return left

    def of_text(self, text: str) -> int:
        words = re.split(SPACES, text) if SPLIT_EXTRAS.search(text) else text.split()
        return sum(map(self.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each row's tokens under a word-level byte-pair vocabulary (a tokenizers JSON file).

    Counts equal those of the tokenizers library without added begin or end tokens;
    special strings inside a text count as one token each.  Returns ``id, n_bytes,
    n_tokens, over_limit``, one row per input row, in one pass without a shuffle.  NULL
    and empty texts have 0 tokens; other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    out = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(vocabulary.value)
        for batch in batches:
            n_tokens = pa.array([counts.of_text(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], n_tokens], names=out.names)

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, out).withColumn("over_limit", F.col("n_tokens") > limit)
