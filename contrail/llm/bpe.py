"""Byte-pair encoding of lower-cased words, and decoding, from a tokenizer file.

The merges of a word are taken by rank from a priority queue. Its symbols form
a doubly linked list, so a merge only touches its neighbours; queue entries
whose symbols have merged otherwise meanwhile are skipped.
"""

from __future__ import annotations

import json
import unicodedata
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tokens import Encoder, map_encoded, tokenizer_file
from contrail.sources.tables import read_table

BATCH_IDS = 1 << 20


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is visible, else the next one from code point 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]


class Merger:
    """The vocabulary, merges and word pattern of a tokenizer file."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        model = file["model"]
        self._ids: dict[str, int] = model["vocab"]
        self._rank = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self._suffix = model["end_of_word_suffix"] or ""
        self._letters = byte_letters()
        self._words = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.added = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._parts = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")").split

    def word(self, word: str) -> list[int]:
        """Ids of one word."""
        symbols = [self._letters[b] for b in word.encode()]
        symbols[-1] += self._suffix
        n, rank = len(symbols), self._rank
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if (r := rank.get(pair)) is not None]
        heapify(queue)
        while queue:
            _, i, pair = heappop(queue)
            j = after[i]
            if j >= n or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j] = pair[0] + pair[1], ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank.get(new := (symbols[i], symbols[k]))) is not None:
                    heappush(queue, (r, i, new))
            if (h := before[i]) >= 0 and (r := rank.get(new := (symbols[h], symbols[i]))) is not None:
                heappush(queue, (r, h, new))
        return [self._ids[s] for s in symbols if s]

    def text(self, text: str) -> list[int]:
        """Ids of a text; added tokens in it keep their own ids."""
        ids = []
        for k, part in enumerate(self._parts(text)):
            if k % 2:
                ids.append(self.added[part])
            else:
                # Letters are lowered one by one: a sigma stays the same at a word's end.
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for word in self._words(lower):
                    ids += self.word(word)
        return ids


def merging_encoder(definition: str) -> Encoder:
    merger = Merger(definition)
    return Encoder(merger.text, merger.added)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` of every row: the token ids of its whole text; none for a null or blank text."""
    def batch(ids, texts):
        ends = np.cumsum([0, *(len(t) // 4 for t in texts)], dtype=np.int32)
        values = pa.array(np.frombuffer(b"".join(texts), np.int32))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), values)], names=["doc_id", "ids"])

    def run(_, documents):
        ids, texts, size = [], [], 0
        for doc_id, encoded in documents:
            ids.append(doc_id)
            texts.append(encoded)
            size += len(encoded) // 4
            if size >= BATCH_IDS:
                yield batch(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield batch(ids, texts)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_encoded(rows, tokenizer, b"", "doc_id long, ids array<int>", run, merging_encoder)


def decoded(spark: SparkSession, ids: Column, tokenizer: str) -> Column:
    """The vocabulary strings of an array of ids, joined by blanks; null for null ids."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = json.load(file)
    names = {i: s for s, i in definition["model"]["vocab"].items()} | {t["id"]: t["content"] for t in definition["added_tokens"]}
    shared = spark.sparkContext.broadcast([names.get(i) for i in range(max(names) + 1)])

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        strings = pa.array(shared.value, pa.string()).take(ids.flatten())
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths], dtype=np.int32)), strings)
        return pc.if_else(ids.is_valid(), pc.binary_join(lists, " "), None)

    return decode(ids)


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of all ``documents`` and of the texts decoded from them."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    rows = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded(spark, F.col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )
