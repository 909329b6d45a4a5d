"""Token ids of texts by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unicode white space. A text is encoded in pieces that each hold at most one
# white-space character before other characters: tokenizers that split words
# with ``\s`` never join characters across the start of such a piece.
_SPACE = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
PIECES = re.compile(f"[{_SPACE}]?[^{_SPACE}]+|[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])|[{_SPACE}]+").findall
# What texts don't hold whose words are separated by single blanks or line feeds.
UNUSUAL = ("  ", " \n", "\n ", "\n\n", *_SPACE.replace(" ", "").replace("\n", ""))

# Pieces whose ids a worker remembers, at about 150 bytes each, and the most bytes of ids in one. Longer
# pieces, such as sentences in scripts without blanks, seldom repeat.
KNOWN_PIECES = 1_000_000
KNOWN_IDS = 64
_ENCODERS: dict[tuple, Encoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Pieces(dict):
    """Ids of pieces, made when first asked for; up to ``KNOWN_PIECES`` short ones are kept.

    With ``before``, keys lack this blank, unless they start with a line feed.
    """

    def __init__(self, encode: Callable[[str], list[int]], before: str = ""):
        super().__init__()
        self._encode, self._before = encode, before

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self._encode(piece if piece[:1] == "\n" else self._before + piece)).tobytes()
        if len(ids) <= KNOWN_IDS and len(self) < KNOWN_PIECES:
            self[piece] = ids
        return ids


class Encoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    Most words of a corpus repeat, so only new pieces go through ``encode``.
    A text that holds one of the ``added`` tokens is encoded as a whole.
    """

    def __init__(self, encode: Callable[[str], list[int]], added: Iterable[str]):
        self._encode, self._added = encode, tuple(added)
        self._piece, self._word = Pieces(encode), Pieces(encode, " ")

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if any(token in text for token in self._added):
            return array("I", self._encode(text)).tobytes()
        if not text or text[0] in _SPACE or text[-1] in _SPACE or any(s in text for s in UNUSUAL):
            return b"".join(map(self._piece.__getitem__, PIECES(text)))
        first, *words = text.replace("\n", " \n").split(" ")
        return self._piece[first] + b"".join(map(self._word.__getitem__, words))


def library_encoder(definition: str) -> Encoder:
    """An encoder that asks the tokenizers library, without truncation, padding or special tokens of its own."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Encoder(lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                   [t.content for t in tokenizer.get_added_tokens_decoder().values()])


def worker_encoder(make: Callable[[str], Encoder], definition: str) -> Encoder:
    """This worker's encoder, kept from task to task."""
    key = make.__module__, make.__name__, definition
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = make(definition)
    return _ENCODERS[key]


def map_encoded(docs: DataFrame, tokenizer: str, end: bytes, schema: str,
                use: Callable[[int, Iterator[tuple[int | None, bytes]]], Iterator[pa.RecordBatch]],
                make: Callable[[str], Encoder] = library_encoder) -> DataFrame:
    """Run ``use(partition, documents)`` over each partition's encoded documents.

    ``docs`` has columns ``doc_id, text``. A document is its id and its token
    ids, followed by ``end``; a null text counts as empty. The tokenizer's
    definition (a few megabytes at most) is read here and sent to the
    executors.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        def documents():
            encode = worker_encoder(make, definition.value).encode
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    yield doc_id.as_py(), encode(text.as_py()) + end

        yield from use(TaskContext.get().partitionId(), documents())

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
