"""Byte-pair encoding and decoding by a trie whose words share the work for their prefixes."""

from __future__ import annotations

import gc
import hashlib
import json
import math
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.chunks import ChunkEncoder

#: Keys of a trie node besides its child bytes: a word that passes through it, and
#: whether a word ends there.
WORD, END = -1, -2
#: From this character on, Unicode versions differ in what is a letter, so the
#: tokenizers library splits such pieces into words.
RARE = "\u0530"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, reversed."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _by_ending(tokens: dict[bytes, int]) -> dict:
    """The tokens as a trie read from their last byte to their first."""
    root: dict = {}
    for token, i in tokens.items():
        node = root
        for byte in reversed(token):
            node = node.setdefault(byte, {})
        node[END] = i
    return root


class WordBpe:
    """The vocabulary of a ``tokenizers`` BPE file with word-end tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, letters = spec["model"], _byte_letters()
        self.library, self.letters = Tokenizer.from_file(path), letters
        suffix = model["end_of_word_suffix"]
        self.names = {i: t for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        #: Tokens by their bytes: inside a word, and at its end.
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for token, i in model["vocab"].items():
            table, body = ((self.final, token.removesuffix(suffix)) if token.endswith(suffix)
                           else (self.inner, token))
            table[bytes(letters[c] for c in body)] = i
        self.inner_ends, self.final_ends = _by_ending(self.inner), _by_ending(self.final)
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair = model["vocab"][a], model["vocab"][b]
            self.rank[pair] = rank
            self.made[model["vocab"][a + b]] = (rank, *pair)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.apart = lru_cache(1 << 18)(self._apart)

    def _apart(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their texts meet.

        Undoes the merges on both sides of the boundary, latest first. At each step
        the two parts that touch would have merged if their own merge ranks before
        the one that took either of them; of equal merges the leftmost goes first.
        """
        left_until = right_until = math.inf
        while True:
            rank = self.rank.get((left, right), math.inf)
            if rank < left_until and rank <= right_until:
                return False
            l_made, r_made = self.made.get(left, (-1,)), self.made.get(right, (-1,))
            if l_made[0] < 0 and r_made[0] < 0:
                return True
            if l_made[0] > r_made[0]:
                left_until, _, left = l_made
            else:
                right_until, right, _ = r_made

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Ids of distinct words.

        The encoding of a prefix is its last token after the encoding of what comes
        before it, so each trie node needs one state: its last token. States are set
        depth first, so the ones above a node are at hand, once per shared prefix.
        """
        root: dict = {}
        for word in words:
            node = root
            for byte in word:
                child = node.get(byte)
                if child is None:
                    child = node[byte] = {WORD: word}
                node = child
            node[END] = True
        out: dict[bytes, list[int]] = {}
        last, start = [-1], [0]
        stack = [(child, 1) for child in root.values() if isinstance(child, dict)]
        while stack:
            node, depth = stack.pop()
            word = node[WORD]
            del last[depth:], start[depth:]
            if END in node:
                token, at = self._last_token(self.final_ends, word, depth, last)
                ids = [token]
                while at:
                    ids.append(last[at])
                    at = start[at]
                out[word[:depth]] = ids[::-1]
            if len(node) > 2 or END not in node:
                token, at = self._last_token(self.inner_ends, word, depth, last)
                last.append(token)
                start.append(at)
                stack += [(child, depth + 1) for key, child in node.items() if key >= 0]
        return out

    def _last_token(self, ends: dict, word: bytes, end: int, last: list[int]) -> tuple[int, int]:
        """The one token that ends here and stays apart from the state before it."""
        at, node = end, ends
        while at:
            at -= 1
            node = node.get(word[at])
            if node is None:
                break
            token = node.get(END)
            if token is not None and (at == 0 or self.apart(last[at], token)):
                return token, at
        raise ValueError(f"the vocabulary lacks a byte of {word[:40]!r}")

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of texts without white space, as little-endian 32-bit integers."""
        split = [self._split(c) for c in chunks]
        ids = self.encode_words({w for parts in split for w in parts if isinstance(w, bytes)})
        packed = {w: b"".join(i.to_bytes(4, "little") for i in v) for w, v in ids.items()}
        return [b"".join(packed[w] if isinstance(w, bytes) else w.to_bytes(4, "little") for w in parts)
                for parts in split]

    def _split(self, chunk: str) -> list[bytes | int]:
        """The words of a piece as UTF-8, special tokens as their ids."""
        if "<|" in chunk and len(parts := self.special_split.split(chunk)) > 1:
            return [x for p in parts if p
                    for x in ([self.special[p]] if p in self.special else self._split(p))]
        if not chunk.isascii() and max(chunk) >= RARE:
            text = self.library.normalizer.normalize_str(chunk)
            return [bytes(map(self.letters.__getitem__, w))
                    for w, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
        # Letter by letter, as a final sigma isn't special here.
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return [w.encode() for w in self.pieces.findall(text)]

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings parted by spaces, as the file names no decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(2)
def _encoder(path: str) -> tuple[WordBpe, ChunkEncoder]:
    bpe = WordBpe(path)
    gc.freeze()  # the vocabulary stays; collections needn't walk it
    return bpe, ChunkEncoder(bpe.encode_chunks)


def round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode each text and decode its ids: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``vocabulary`` is the path of a ``tokenizers`` BPE file on every machine. The
    digests are over the ids as little-endian unsigned 32-bit integers and over the
    decoded text in UTF-8. A null text is empty and has no tokens; every row gives
    one row. Texts are encoded whole, a few at a time, without a shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, encoder = _encoder(vocabulary)
        for batch in batches:
            n, ids_hash, text_hash = [], [], []
            for ids in encoder.ids(x.as_py() for x in batch.column(1)):
                n.append(len(ids))
                ids_hash.append(hashlib.sha256(ids).hexdigest())
                text_hash.append(hashlib.sha256(bpe.decode(ids.tolist()).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids_hash, pa.string()),
                 pa.array(text_hash, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
