"""Toxic documents by compression distance to two zstandard dictionaries."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

WORD = re.compile(r"[^\W\d_]+")
#: At the end of both dictionaries and around every window: a text of a few bytes isn't
#: compressed at all and its last bytes never match, so the window's own cost shows.
CARRIER = b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a window, and words from one window to the next; phrases of up to three words
#: lie whole in some window.
SPAN, STEP = 6, 4
PHRASE = 3
#: Letters of a word's stem, and bytes for each of stem and word.
STEM, DIGEST = 4, 12
#: Bytes saved from which a window counts; each level is one feature.
GAINS = (5, 8, 12, 16)
FOLDS = 3
#: Words whose codes a worker keeps; beyond it the memory starts anew.
KEPT_WORDS = 100_000


class _Codes(dict):
    """Words as digests of their stem and of themselves.

    So a compressor finds stems, words and phrases again, but no chance run of letters.
    """

    def __missing__(self, word: str) -> bytes:
        self[word] = code = b"".join(blake2b(part.encode("utf-8", "replace"), digest_size=DIGEST).digest()
                                     for part in (word[:STEM], f"{word} "))
        return code

    def encode(self, words: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, words))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=3, min_match=6, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_dict_id=False)
    d = zstandard.ZstdCompressionDict(content + CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    d.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=d, compression_params=how)


@dataclass
class CompressionClassifier:
    """Two dictionaries, and weights that turn compression gains into a probability.

    The toxic dictionary is used together with the ordinary one, so ordinary words cost
    about the same with and without it.
    """

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(GAINS) + 1))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("codes", "compressors")}

    def gains(self, words: list[str]) -> np.ndarray:
        """Bytes that the toxic dictionary saves in each window of the words."""
        if "compressors" not in self.__dict__:
            self.compressors = [_compressor(c) for c in (self.ordinary, self.ordinary + self.toxic)]
        if "codes" not in self.__dict__ or len(self.codes) > KEPT_WORDS:
            self.codes = _Codes()
        text, width = self.codes.encode(words), 2 * DIGEST
        without, with_toxic = (c.compress for c in self.compressors)
        found = []
        for at in range(0, max(len(words) - SPAN + STEP, min(len(words), 1)), STEP):
            window = CARRIER + text[at * width:(at + SPAN) * width] + CARRIER[:32]
            found.append(len(without(window)) - len(with_toxic(window)))
        return np.array(found, int)

    def features(self, words: list[str]) -> np.ndarray:
        """The log share of windows that the toxic dictionary shortens, by gain."""
        gain = self.gains(words)
        count = np.array([np.count_nonzero(gain >= g) for g in GAINS])
        return np.append(np.log(100 * count / (len(gain) + 8) + 0.3), 1.0)

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-self.features(WORD.findall((text or "").lower())) @ self.weights)))


def _beginnings(word: str) -> list[str]:
    """The word, and its beginnings of as many letters as a stem or more."""
    return [f"{word} "[:end] for end in range(min(STEM, len(word) + 1), len(word) + 2)]


def _phrases(words: list[str]) -> Iterator[tuple[str, ...]]:
    for n in range(2, PHRASE + 1):
        yield from zip(*(words[i:] for i in range(n)))


def _counts(texts: list[list[str]], phrases: set[tuple[str, ...]]) -> Counter:
    """How often word beginnings and the given phrases come in texts."""
    words, found = Counter(), Counter()
    for text in texts:
        words.update(text)
        found.update(filter(phrases.__contains__, _phrases(text)))
    for word, k in words.items():
        for beginning in _beginnings(word):
            found[beginning] += k
    return found


def _toxic_samples(toxic: list[list[str]], ordinary: list[list[str]]) -> Counter:
    """Words and phrases of toxic texts that are far more frequent there, with their counts.

    Most of a toxic text is ordinary, so only these are samples of toxic text. A word
    counts by any of its beginnings, a phrase only if none of its words does.
    """
    least = max(3, 0.02 * len(toxic))
    texts = Counter(b for text in toxic for b in {b for word in set(text) for b in _beginnings(word)})
    known = {b for b, k in texts.items() if k >= least}
    common = {word for text in toxic for word in text if f"{word} " in known}
    texts = Counter(p for text in toxic for p in {p for p in _phrases(text) if common.issuperset(p)})
    phrases = {p for p, k in texts.items() if k >= least}
    here, there = _counts(toxic, phrases), _counts(ordinary, phrases)
    rate = (sum(map(len, toxic)) + 1) / (sum(map(len, ordinary)) + 1)
    marks = {piece for piece in known | phrases if here[piece] > 12 * rate * (there[piece] + 0.5)}
    samples = Counter((word,) for text in toxic for word in text if not marks.isdisjoint(_beginnings(word)))
    samples.update({piece: here[piece] for piece in marks if isinstance(piece, tuple)
                    and not any((word,) in samples for word in piece)})
    return samples


def _toxic_dictionary(toxic: list[list[str]], ordinary: list[list[str]], codes: _Codes, size: int) -> bytes:
    """The samples of toxic text, the most frequent ones last."""
    samples = sorted(_toxic_samples(toxic, ordinary).items(), key=lambda x: (x[1], x[0]))
    return b"".join(codes.encode(words) for words, _ in samples)[-size:]


def _ordinary_dictionary(texts: list[list[str]], codes: _Codes, size: int) -> bytes:
    samples = [codes.encode(text[i:i + 8]) for text in texts for i in range(0, len(text), 8)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on; they are the dictionary
        return b"".join(dict.fromkeys(samples))[-size:]


def train(texts: list[str], toxic: list[int], size: int = 32768) -> CompressionClassifier:
    """Train on texts and whether each is toxic (0 or 1).

    The weights are fitted to gains that each text has with a toxic dictionary of the
    other texts, so they hold for texts that weren't learnt from.
    """
    same: dict[str, str] = {}
    words = [[same.setdefault(w, w) for w in WORD.findall(text.lower())] for text in texts]
    codes = _Codes()
    ordinary = _ordinary_dictionary([w for w, t in zip(words, toxic, strict=True) if not t], codes, size)

    def model(fold: int | None) -> CompressionClassifier:
        kinds: tuple[list, list] = [], []
        for i, (w, t) in enumerate(zip(words, toxic, strict=True)):
            if i % FOLDS != fold:
                kinds[t].append(w)
        return CompressionClassifier(_toxic_dictionary(kinds[1], kinds[0], codes, size), ordinary)

    rows = np.zeros((len(words), len(GAINS) + 1))
    for fold in range(FOLDS):
        other = model(fold)
        for i in range(fold, len(words), FOLDS):
            rows[i] = other.features(words[i])
    final = model(None)
    if words:
        final.weights = _logistic(rows, np.array(toxic), [len(toxic) - sum(toxic), sum(toxic)])
    return final


def fit(labelled: DataFrame, sample: int = 4000, size: int = 32768) -> CompressionClassifier:
    """Train on rows of ``text, toxic`` (0 or 1; others are ignored).

    At most ``sample`` distinct texts are learnt from, a quarter of them toxic if there
    are as many, chosen by the hash of the text. Without toxic rows every score is near 0.
    """
    rows = labelled.where("toxic in (0, 1)").select("toxic", F.coalesce("text", F.lit("")).alias("text"))
    counts = dict(map(tuple, rows.groupBy("toxic").count().collect()))
    picked = [(text, toxic) for toxic, n in ((1, sample // 4), (0, sample - sample // 4)) if counts.get(toxic)
              for text in _lowest_hashes(rows.where(F.col("toxic") == toxic).select("text"), n, counts[toxic])]
    return train([text for text, _ in picked], [toxic for _, toxic in picked], size)


def _lowest_hashes(texts: DataFrame, n: int, count: int) -> list[str]:
    """The ``n`` distinct texts with the smallest hashes, of ``count`` rows.

    A bound on the hash leaves about ``2 n`` rows already in the scan, so few texts are
    shuffled and sent. Where copies leave too few distinct ones, the bound is raised.
    """
    share = 2 * (n + 50) / count
    while True:
        near = texts if share >= 1 else texts.where(F.xxhash64("text") < int((share - 0.5) * 2.0 ** 64))
        found = [r["text"] for r in near.distinct().orderBy(F.xxhash64("text"), "text").limit(n).collect()]
        if len(found) == n or share >= 1:
            return found
        share *= 4


def _logistic(x: np.ndarray, y: np.ndarray, n_docs: list[int]) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    w[-1] = np.log((n_docs[1] + 0.5) / (n_docs[0] + 0.5))
    ridge = np.diag([0.5] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w = w + np.clip(step, -2, 2)
    return w


def score(docs: DataFrame, model: CompressionClassifier, threshold: float = 0.3,
          text_col: str = "text", prefix: str = "") -> DataFrame:
    """The documents with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Every whole text is scored, from its words alone. Null and empty texts, and
    those without letters, get the score of a text without toxic words. ``prefix``
    goes before both names where the documents have columns of the same name.
    """
    names = [f"{prefix}score", f"{prefix}predicted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            scores = np.array([model.score(t.as_py()) for t in batch.column(at)], float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*batch.schema.names, *names])

    schema = StructType([*docs.schema.fields, StructField(names[0], DoubleType()),
                         StructField(names[1], IntegerType())])
    return docs.mapInArrow(run, schema)
