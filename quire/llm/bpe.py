"""Byte-pair encoding with word ends, computed over a trie of distinct words.

In such an encoding the last token of every prefix of a word is settled by the
prefix alone: it is the one token that ends there and stays apart from the last
token before it. So a task puts its distinct words into a trie and walks it
depth first, keeping the last token of each prefix; words that begin alike
share that work, and a word's tokens are read back along its own path.

Whether two tokens stay apart is found by merging their symbols in the order
of the vocabulary's merges, once for each pair.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm.tables import nullable, table

#: Words that a task remembers before it starts afresh.
WORDS_KEPT = 700_000
#: Texts' characters that are held as tokens at a time.
AT_ONCE = 1 << 22
WORD_END = "</w>"
#: Stands for the token before a word's first.
WORD_START = -1
#: The rank of pairs that no rule merges.
NEVER = 1 << 30


def ascii_words(told: dict) -> re.Pattern:
    """How a tokenizer file's rules cut printable ASCII text in lower case.

    Raises ValueError for a file whose rules are of another kind than this module's.
    """
    steps = [n["type"] for n in (told["normalizer"] or {}).get("normalizers", [])]
    cuts = (told["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"] or told["model"].get("end_of_word_suffix") != WORD_END or told["decoder"]:
        raise ValueError("the tokenizer file must lower-case text, cut it by a pattern, mark the ends of words and have no decoder")
    split, by_bytes = cuts
    pattern = split["pattern"].get("Regex", "")
    found = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")) if pattern and r"\p" not in re.sub(r"\[[^]]*]", "", pattern) else None
    if not found or any(" " in w for w in found.findall(" a 1 . ' ")) or split["behavior"] != "Removed" or not split["invert"] or by_bytes["add_prefix_space"] or by_bytes["use_regex"]:
        raise ValueError(f"words can't be cut by {pattern!r}: its matches must be the words, without blanks, and letters and digits stand in brackets")
    return found


class WordEncoder:
    """Encodes words by the vocabulary and merges of a tokenizer file's JSON text.

    An encoding is a pair: ids as little-endian 32-bit integers, and the text
    that they decode to, with a blank after every token.
    """

    def __init__(self, definition: str):
        told = json.loads(definition)
        self.ascii_words = ascii_words(told)
        self.ids: dict[str, int] = told["model"]["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(told["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.packed = {i: i.to_bytes(4, "little") for i in self.names}
        self.sizes = {i: len(self.symbols(t)) for t, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.apart: dict[int, bool] = {}
        rules = Tokenizer.from_str(definition)
        self.normalize, self.cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.known: dict[str, tuple[bytes, str]] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """The symbols after all merges, earliest rule first, leftmost place first."""
        while len(symbols) > 1:
            ranks = [self.ranks.get(pair, NEVER) for pair in pairwise(symbols)]
            if (rank := min(ranks)) == NEVER:
                break
            i = ranks.index(rank)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    @staticmethod
    def symbols(token: str) -> list[str]:
        """A token's characters; the last has the word's end."""
        if token.endswith(WORD_END) and len(token) > len(WORD_END):
            body = token[: -len(WORD_END)]
            return [*body[:-1], body[-1] + WORD_END]
        return list(token)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the token ``right`` whole after ``left`` (or at a word's start)."""
        tokens = [self.names[t] for t in (left, right) if t != WORD_START]
        if len(self.apart) > 2_000_000:
            self.apart.clear()
        known = self.apart[left << 32 | right] = self.merged([s for t in tokens for s in self.symbols(t)]) == tokens
        return known

    def last_token(self, word: str, n: int, lasts: list[int], end: str = "") -> int:
        """The last token of a word's first n characters, given those of all shorter prefixes in ``lasts``."""
        ids, apart = self.ids, self.apart
        for start in range(max(0, n - self.longest), n):
            token = ids.get(word[start:n] + end)
            if token is not None:
                left = lasts[start]
                known = apart.get(left << 32 | token)
                if known or known is None and self.stay_apart(left, token):
                    return token
        raise ValueError(f"the vocabulary has no token for {word[n - 1]!r}")

    def encode_words(self, words: set[str]) -> dict[str, tuple[bytes, str]]:
        """The encoding of each word (written in the vocabulary's byte characters)."""
        out, path, lasts = {}, "", [WORD_START]
        for word in sorted(words):  # depth first over the trie of all words but for their last characters
            left = len(word)
            shared = min(left - 1, len(path))
            while word[:shared] != path[:shared]:
                shared -= 1
            del lasts[shared + 1 :]
            for n in range(shared + 1, left):
                lasts.append(self.last_token(word, n, lasts))
            path = word[:-1]
            tokens = [self.last_token(word, left, lasts, WORD_END)]
            while left := left - self.sizes[tokens[-1]]:
                tokens.append(lasts[left])
            out[word] = self.encoding(tokens[::-1])
        return out

    def encoding(self, tokens: list[int]) -> tuple[bytes, str]:
        """Ids in bytes, and their text: the file has no decoder of its own, so blanks part the tokens."""
        return b"".join([self.packed[t] for t in tokens]), "".join([self.names[t] + " " for t in tokens])

    def words(self, chunk: str) -> list[str]:
        """The words that the file's rules make of a text, in the vocabulary's byte characters."""
        if chunk.isascii() and chunk.isprintable():
            return self.ascii_words.findall(chunk.lower())
        return [w for w, _ in self.cut(self.normalize(chunk))]

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks of text without blanks that are not known yet."""
        marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        plain, marked = {}, {}
        for chunk in chunks:
            if marks and marks.search(chunk):
                marked[chunk] = [([p] if p in self.special else self.words(p), p in self.special) for p in marks.split(chunk) if p]
            else:
                plain[chunk] = self.words(chunk)
        encoded = self.encode_words({w for words in plain.values() for w in words} | {w for parts in marked.values() for words, special in parts if not special for w in words})
        for chunk, words in plain.items():
            self.known[chunk] = encoded[words[0]] if len(words) == 1 else self.joined([encoded[w] for w in words])
        for chunk, parts in marked.items():
            self.known[chunk] = self.joined([self.encoding([self.special[w]]) if special else encoded[w] for words, special in parts for w in words])

    @staticmethod
    def joined(encodings: list[tuple[bytes, str]]) -> tuple[bytes, str]:
        return b"".join([e[0] for e in encodings]), "".join([e[1] for e in encodings])

    def encode_all(self, texts: list[str | None]) -> list[tuple[bytes, str]]:
        """Each text's ids (null: none) and the text that they decode to; new words of all texts go into one trie."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        parts = [t.replace("\n", " ").split(" ") if t else [] for t in texts]
        if new := set().union(*parts) - self.known.keys():
            self.learn(new)
        out = []
        for words in parts:
            ids, text = self.joined([self.known[w] for w in words])
            out.append((ids, text[:-1]))
        return out

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """``encode_all`` for one text."""
        return self.encode_all([text])[0]


def encoder_of(shared: dict) -> WordEncoder:
    """The encoder for a broadcast {"definition": ...}; a Python worker makes it once and keeps it for all its tasks."""
    if "encoder" not in shared:
        shared["encoder"] = WordEncoder(shared["definition"])
    return shared["encoder"]


def encode_texts(texts: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``texts`` without the text column, with its token ids (binary, little-endian 32-bit) and decoded text.

    New columns: n_tokens, ids, decoded (earlier ones of these names go). Null
    and empty texts have no tokens. A tokenizer file with rules of another kind
    raises ValueError.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    ascii_words(json.loads(definition))  # a file that can't be used is refused here
    sent = texts.sparkSession.sparkContext.broadcast({"definition": definition})  # a vocabulary file, whatever the input
    made = ["n_tokens", "ids", "decoded"]
    kept = [c for c in texts.columns if c.lower() not in made and c != text]
    rows = texts.select(F.col(f"`{text}`").alias("text"), *[F.col(f"`{c}`") for c in kept])
    shape = nullable(rows.drop("text").withColumns({"n_tokens": F.lit(0).cast("long"), "ids": F.lit(b""), "decoded": F.lit("")}).schema) if kept else "n_tokens long, ids binary, decoded string"
    names = [*kept, *made]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(sent.value)
        for batch in batches:
            texts, a = batch.column(0), 0
            while a < batch.num_rows:
                part, size, b = [], 0, a
                while b < batch.num_rows and (b == a or size < AT_ONCE):
                    part.append(texts[b].as_py())
                    size += len(part[-1] or "")
                    b += 1
                found = encoder.encode_all(part)
                ids = [f[0] for f in found]
                new = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array([f[1] for f in found], pa.string())]
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns[1:], *new], names)
                a = b

    return rows.mapInArrow(encode, shape)


def word_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text that they decode to."""
    found = encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), word_tokenizer())
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
