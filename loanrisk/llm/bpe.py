"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

The vocabulary is a JSON file of a word-level BPE tokenizer: texts are brought
to NFC and lower case, cut into words, and each word's bytes are merged pair by
pair.  A segment tree holds the rank of every adjacent pair; its root is the
leftmost pair of the lowest rank, and a merge updates three leaves.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from loanrisk.session import ship_package

#: White space of the vocabulary's patterns (Unicode White_Space).
SPACE = "\t-\r \x85\xa0  -     　"
#: Characters that str.split() takes as white space and the patterns do not.
_ONLY_PYTHON = re.compile("[\x1c-\x1f]")
_SPACES = re.compile(f"[{SPACE}]+")

#: Words kept with their tokens in each worker; others are encoded again.
CACHED_WORDS = 400_000
_PIECE_CHARS = 1 << 20
_NEVER = 1 << 62


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def character_blocks() -> Iterator[str]:
    """All characters in order, without surrogates."""
    return ("".join(map(chr, range(i, i + 0x800))) for i in range(0, 0x110000, 0x800) if i != 0xD800)


def letter_class(kind: str) -> str:
    """The characters of a Unicode category, as ranges for a regular expression.

    The tables are those of the tokenizers library, not Python's, which may be older.
    """
    runs = pre_tokenizers.Split(Regex(rf"\p{{{kind}}}+"), "removed", invert=True)
    return "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}"
                   for block in character_blocks() for run, _ in runs.pre_tokenize_str(block))


def newer_capitals() -> dict[int, str]:
    """Small letters of the capitals that Python's tables do not know."""
    lower = normalizers.Lowercase().normalize_str
    unknown = ("".join(c for c in block if unicodedata.category(c) == "Cn") for block in character_blocks())
    return {ord(c): small for chars in unknown for c, small in zip(chars, lower(chars)) if small != c}


class PairTree:
    """Minimum over the ranks of adjacent pairs, leftmost first.

    A leaf holds rank * width + place, so the least value names the place.
    """

    def __init__(self, ranks: list[int]):
        self.width = 1 << max(0, len(ranks) - 1).bit_length()
        leaves = [r * self.width + i if r < _NEVER else _NEVER for i, r in enumerate(ranks)]
        self.node = node = [_NEVER] * self.width + leaves + [_NEVER] * (self.width - len(ranks))
        for i in range(self.width - 1, 0, -1):
            left, right = node[2 * i], node[2 * i + 1]
            node[i] = left if left < right else right

    def put(self, place: int, rank: int) -> None:
        node, i = self.node, self.width + place
        node[i] = rank * self.width + place if rank < _NEVER else _NEVER
        while i > 1:
            left, right = node[i], node[i ^ 1]
            i >>= 1
            least = left if left < right else right
            if node[i] == least:
                break
            node[i] = least


class Codec:
    """Encodes and decodes with the vocabulary of a tokenizer file's text."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        model, vocab = told["model"], told["model"]["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b if not a.endswith(suffix) else a[:-len(suffix)] + b])
                       for rank, (a, b) in enumerate(pairs)}
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + suffix] for c in letters]
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = next(p for p in told["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"].replace(r"\s", SPACE)
        self.piece = re.compile(pattern.replace(r"\p{L}", letter_class("L")).replace(r"\p{N}", letter_class("N")))
        self.capitals = newer_capitals()
        self.compose = normalizers.NFC().normalize_str
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Token ids of one word (no white space)."""
        data = word.encode()
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        none, merges, size = (_NEVER, 0), self.merges, len(ids)
        if size == 1:
            return ids
        tree = PairTree([merges.get(pair, none)[0] for pair in zip(ids, ids[1:])])
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while (least := tree.node[1]) < _NEVER:
            at = least % tree.width
            gone = after[at]
            ids[at] = merges[ids[at], ids[gone]][1]
            ids[gone] = -1
            then = after[at] = after[gone]
            tree.put(gone, _NEVER) if gone < size - 1 else None
            if then < size:
                before[then] = at
                tree.put(at, merges.get((ids[at], ids[then]), none)[0])
            else:
                tree.put(at, _NEVER)
            if (prior := before[at]) >= 0:
                tree.put(prior, merges.get((ids[prior], ids[at]), none)[0])
        return [i for i in ids if i >= 0]

    def _piece(self, piece: str) -> bytes:
        if len(self.pieces) >= CACHED_WORDS:
            self.pieces.clear()
        self.pieces[piece] = out = struct.pack(f"{len(ids := self.merge(piece))}i", *ids)
        return out

    def _word(self, word: str) -> bytes:
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        known, new = self.pieces, self._piece
        small = word if word.isascii() else word.translate(self.capitals)
        self.words[word] = out = b"".join([known.get(p) or new(p) for p in self.piece.findall(small)])
        return out

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            if not unicodedata.is_normalized("NFC", text):
                text = self.compose(text)
            text = text.replace("Σ", "σ")  # lower() would write one at a word's end differently
        text = text.lower()
        words = _SPACES.split(text) if _ONLY_PYTHON.search(text) else text.split()
        known, new = self.words, self._word
        return b"".join([known.get(w) or new(w) for w in words])

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text as packed 32-bit integers."""
        text = text or ""
        if not self.cut or "<" not in text:
            return self._plain(text)
        return b"".join(np.int32(self.special[part]).tobytes() if part in self.special else self._plain(part)
                        for part in self.cut.split(text))

    def encode_all(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Token ids of the texts, in lists for about a megabyte of text each."""
        packed, chars = [], 0
        for text in texts:
            packed.append(self.encode(text := text.as_py()))
            chars += len(text or "")
            if chars >= _PIECE_CHARS:
                yield _id_lists(packed)
                packed, chars = [], 0
        if packed:
            yield _id_lists(packed)

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """Texts of token ids: the tokens' names, one space between them."""
        return _joined(ids, self.tokens)


def _id_lists(packed: list[bytes]) -> pa.ListArray:
    at = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _joined(ids: pa.ListArray, names: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), " ")


def read_codec(spark: SparkSession, path: str) -> Callable[[], Codec]:
    """The codec of a tokenizer file, made once in each Python worker."""
    with open(path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    ship_package(spark)
    return lambda: _codec(definition)


_CODECS: dict[int, Codec] = {}


def _codec(definition) -> Codec:
    if (key := hash(definition.value)) not in _CODECS:
        _CODECS[key] = Codec(definition.value)
    return _CODECS[key]


def default_vocabulary() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``ids`` (array of int).

    One row per input row, in any order.  A null or empty text has no tokens.
    Control tokens written out in a text become that token.  Other columns are
    ignored, whatever their names.
    """
    codec = read_codec(docs.sparkSession, vocabulary or default_vocabulary())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for ids in codec().encode_all(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(first, len(ids)), ids], names=[id_col, "ids"])
                first += len(ids)

    kept = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text_"))
    return kept.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def round_trip_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       vocabulary: str | None = None) -> DataFrame:
    """Digests of each text's token ids and of the text decoded from them.

    ``n_tokens``; ``ids_sha256`` of the decimal ids joined by one space;
    ``decoded_sha256`` of the decoded text in UTF-8.  Encoding and decoding run
    in one pass, so the ids of a large corpus need not be stored to compare two
    vocabularies or releases.  Empty texts give digests of the empty string.
    """
    codec = read_codec(docs.sparkSession, vocabulary or default_vocabulary())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        def digests(texts: pa.Array) -> pa.Array:
            return pa.array([sha256(t.as_buffer() or b"").hexdigest() for t in texts.cast(pa.binary())])

        own = codec()
        decimals = pa.array([str(i) for i in range(len(own.tokens))])
        for batch in batches:
            first = 0
            for ids in own.encode_all(batch.column(1)):
                yield pa.record_batch([
                    batch.column(0).slice(first, len(ids)), pc.list_value_length(ids).cast(pa.int64()),
                    digests(_joined(ids, decimals)), digests(own.decode_all(ids))],
                    names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])
                first += len(ids)

    kept = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text_"))
    return kept.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long, "
                                "ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return round_trip_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
