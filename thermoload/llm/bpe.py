"""Byte-pair encoding of whole texts with a published vocabulary, and decoding.

The vocabulary file is a ``tokenizers`` JSON file whose BPE model marks word
ends with a suffix.  Distinct words are put in order, which walks the trie of
their letters depth first: each prefix keeps the last token of its encoding,
found once and shared by all words that start with it.  A word's tokens are
read back from its end.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from thermoload.llm.words import release_memory
from thermoload.session import ship_package
from thermoload.storage import read_table

VOCABULARY = "word_bpe_49k.json"
# Encodings kept per Python worker; when full, the store starts anew.
KEPT_WORDS = 200_000


class WordEncoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._find = regex.compile(split["pattern"]["Regex"], regex.V0).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        names = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        # Inside, a byte is the character of the same number and a word's last byte carries a mark.
        to_byte = {c: chr(b) for b, c in enumerate(_byte_characters())}
        self._inner, self._last = {}, {}
        for token, i in model["vocab"].items():
            ends = token.endswith(self.suffix)
            text = "".join(to_byte[c] for c in (token.removesuffix(self.suffix) if ends else token))
            (self._last if ends else self._inner)[text] = i
        self._text = {i: (t, False) for t, i in self._inner.items()} | {i: (t, True) for t, i in self._last.items()}
        vocab = model["vocab"]
        self._merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self._merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        self._longest = max(map(len, [*self._inner, *self._last]))
        self._fits: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}

    def _fit(self, left: int, right: int) -> bool:
        """True when merging the letters of two tokens by rank ends in just these tokens."""
        (a, _), (b, ends) = self._text[left], self._text[right]
        parts = [self._inner[c] for c in a + b]
        if ends:
            parts[-1] = self._last[b[-1]]
        while len(parts) > 1:
            best = min(self._merges.get(p, (1 << 30, 0)) for p in zip(parts, parts[1:]))
            if best[0] == 1 << 30:
                break
            merged, i = [], 0
            while i < len(parts):
                if i + 1 < len(parts) and self._merges.get((parts[i], parts[i + 1])) == best:
                    merged.append(best[1])
                    i += 2
                else:
                    merged.append(parts[i])
                    i += 1
            parts = merged
        if len(self._fits) > KEPT_WORDS:
            self._fits.clear()
        return self._fits.setdefault((left, right), parts == [left, right])

    def _last_token(self, word: str, end: int, tokens: dict[str, int], states: list[tuple[int, int]]) -> tuple[int, int]:
        """Last token of ``word[:end]`` and where it starts; ``states`` has the shorter prefixes'."""
        known = self._fits
        for start in range(max(0, end - self._longest), end):
            token = tokens.get(word[start:end])
            if token is None:
                continue
            if start == 0:
                return token, 0
            left = states[start][0]
            fits = known.get((left, token))
            if self._fit(left, token) if fits is None else fits:
                return token, start
        raise ValueError(f"the vocabulary cannot spell {word!r}")

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words in one depth-first walk over their prefixes."""
        spelled = sorted((w.encode("utf-8").decode("latin-1"), w) for w in words)
        states: list[tuple[int, int]] = [(-1, 0)]
        before = ""
        for text, word in spelled:
            shared = len(os.path.commonprefix((before, text)))
            del states[min(shared, len(text) - 1) + 1 :]
            for end in range(len(states), len(text)):
                states.append(self._last_token(text, end, self._inner, states))
            token, start = self._last_token(text, len(text), self._last, states)
            ids = [token]
            while start:
                token, start = states[start]
                ids.append(token)
            self._known[word] = np.array(ids[::-1], dtype="<u4").tobytes()
            before = text

    def forget(self) -> None:
        """Drop the encodings of words seen so far."""
        self._known.clear()

    def words(self, text: str) -> list[str]:
        """Words of a text that holds no special token."""
        if not text.isascii():
            # Letters are lowered one by one, so a sigma has one lower form wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self._find(text.lower())

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            if self._cut and "<" in text and (parts := self._cut.split(text))[1:]:
                split.append([self.special[p] if i % 2 else self.words(p) for i, p in enumerate(parts)])
            else:
                split.append([self.words(text)])
        distinct = set().union(*(part for parts in split for part in parts if isinstance(part, list)))
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        self.learn(distinct.difference(self._known))
        get = self._known.__getitem__
        return [
            b"".join(b"".join(map(get, p)) if isinstance(p, list) else p.to_bytes(4, "little") for p in parts)
            for parts in split
        ]

    def decode(self, ids: bytes) -> str:
        """Token strings joined by spaces, special tokens included."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _byte_characters() -> list[str]:
    """Printable character that byte-level vocabularies use for each byte value."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder of a vocabulary, made once."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(vocabulary)
    return _ENCODERS[key]


def tokenize(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole ``text`` and decode the ids again.

    ``vocabulary`` is the content of the vocabulary file.  Adds ``n_tokens``,
    ``ids_sha256``, ``decoded_sha256`` and, if asked for, ``token_ids`` to the
    columns of ``docs`` without ``text``.  A null or empty text has no tokens.
    Columns of ``docs`` that bear the new names are replaced.
    """
    ship_package(docs.sparkSession)
    added = ["n_tokens", "ids_sha256", "decoded_sha256", *["token_ids"] * with_ids]
    kept = [c for c in docs.columns if c != "text" and c not in added]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = docs.select(*[f"`{c}`" for c in kept]).schema.add("n_tokens", "long").add("ids_sha256", "string")
    schema = schema.add("decoded_sha256", "string")
    if with_ids:
        schema = schema.add("token_ids", ArrayType(IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for batch in batches:
            # Smaller runs of rows bound what long texts hold in memory at once.
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = coder.encode_batch(texts)
                columns = {c: part.column(c) for c in kept}
                columns["n_tokens"] = pa.array([len(x) // 4 for x in ids], pa.int64())
                columns["ids_sha256"] = pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string())
                columns["decoded_sha256"] = pa.array(
                    [hashlib.sha256(coder.decode(x).encode()).hexdigest() for x in ids], pa.string()
                )
                if with_ids:
                    ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                    columns["token_ids"] = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.RecordBatch.from_pydict(columns)
        coder.forget()
        release_memory()

    return docs.select(*[f"`{c}`" for c in kept], "text").mapInArrow(encode, schema)


def vocabulary_text(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Content of a vocabulary file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and decoded texts of all ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return tokenize(docs, vocabulary_text(), with_ids=False)
