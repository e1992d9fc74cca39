"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled texts: one of ordinary
wording, and the same with the word stems that toxic texts use far more often.
A window of text that compresses better with the second speaks for toxicity.
A logistic curve, calibrated on labelled documents under dictionaries that they
did not train, turns a document's strongest windows into a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from tillwise.llm import flat_text as ft

#: Words of a window, and words from one window to the next.
WINDOW, STEP = 8, 8
#: Windows of a document that enter its score.
STRONGEST = 6
SETTINGS = dict(strategy=zstandard.STRATEGY_LAZY2, window_log=17, hash_log=17, chain_log=17, search_log=6, min_match=6,
                write_content_size=False, write_dict_id=False)
#: Bytes of usual wording in both dictionaries.
COMMON = 2000
#: Stands before every window; see ``_lengths``.
OPENING = b"0123456789" * 2 + b"#$%&()*+,-./:;<=>?@[" + b"0987654321"
#: Times that each byte is written. A match must then save more to pay off, so whole words stand out from parts.
WIDE = 2
#: Bytes coded and windows compressed at a time, which bound the memory of a task.
CODED, PACKED = 128 << 10, 2000


@dataclass
class Model:
    """The two dictionaries and the calibrated curve."""

    toxic: bytes
    ordinary: bytes
    centre: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        x = features - self.centre
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -40, 40)))


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with blanks between words, and the same bytes coded with what is before them.

    The code of a letter depends on its word up to there. So the dictionaries
    match words from their beginning, not an ending or a middle that looks alike.
    """
    table = ft.lower_ascii()
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    plain, at = table[data], np.arange(len(data))
    begins = np.where(plain == 32, at, 0)
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = edges
    sums = ft.prefix_sums(plain, np.where(np.arange(256) == 32, np.uint64(0), ft.byte_codes(np.arange(256))))
    # a word that begins a text has no blank before it, so its hash is that of the letters alone
    first = np.maximum.accumulate(begins)
    first += plain[first] == 32 if len(data) else 0
    code = ft.range_hashes(sums, np.minimum(first, at), at + 1)
    return plain, np.where(plain == 32, 32, 33 + code % np.uint64(223)).astype(np.uint8)


def _coded(text: str) -> bytes:
    data = np.frombuffer(text.encode(), np.uint8)
    return _letters(data, np.array([0, len(data)]))[1].tobytes()


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every window, and the windows before each text."""
    starts, ends, bounds = ft.word_ranges(data, offsets, ft.word_table())
    counts = np.diff(bounds)
    windows = np.where(counts > 0, 1 + np.maximum(counts - WINDOW + STEP - 1, 0) // STEP, 0)
    window_bounds = np.concatenate([[0], np.cumsum(windows)])
    within = np.arange(window_bounds[-1]) - np.repeat(window_bounds[:-1], windows)
    first = np.repeat(bounds[:-1], windows) + within * STEP
    last = np.minimum(first + WINDOW, np.repeat(bounds[1:], windows)) - 1
    # with the blanks around it, so that a whole word matches longer than a part
    return np.maximum(starts[first] - 1, 0), np.minimum(ends[last] + 1, len(data)), window_bounds


def _wide(text: bytes) -> bytes:
    return np.repeat(np.frombuffer(text, np.uint8), WIDE).tobytes()


def _lengths(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, dictionary: bytes) -> np.ndarray:
    """Compressed length of each window under a dictionary."""
    if not len(starts):
        return np.zeros(0, np.int64)
    known = zstandard.ZstdCompressionDict(_wide(dictionary) + OPENING, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(compression_params=zstandard.ZstdCompressionParameters(**SETTINGS), dict_data=known)
    # Each window follows an opening that both dictionaries hold. Without it,
    # zstandard stores short windows as they are and a single match saves nothing.
    opening = np.frombuffer(OPENING, np.uint8)
    lengths = np.zeros(len(starts), np.int64)
    for first in range(0, len(starts), PACKED):
        part = slice(first, first + PACKED)
        sizes = (ends[part] - starts[part]) * WIDE + len(opening)
        begins = np.cumsum(sizes) - sizes
        within = np.arange(sizes.sum()) - np.repeat(begins + len(opening), sizes)
        packed = np.where(within < 0, opening[np.minimum(within, -1)],
                          data[np.maximum(np.repeat(starts[part], sizes) + within // WIDE, 0)])
        segments = np.stack([begins, sizes], axis=1).astype("<u8").tobytes()
        done = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(packed.tobytes(), segments), threads=0)
        lengths[part] = np.fromiter(map(len, done), np.int64, len(done))
    return lengths


def _advantage(data, starts, ends, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Bytes that the toxic dictionary saves on each window."""
    return _lengths(data, starts, ends, ordinary) - _lengths(data, starts, ends, toxic)


def features(texts: pa.Array, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Per text: its strongest windows, the mean over all, and the log of their number."""
    rows = []
    for lo, hi, _, offsets in ft.slices(texts):
        coded = [_letters(*part[2:]) for part in ft.slices(texts.slice(lo, hi - lo), CODED)]
        plain, data = (np.concatenate(x) for x in zip(*coded))
        starts, ends, bounds = _windows(plain, offsets)
        saved = _advantage(data, starts, ends, toxic, ordinary)
        block = np.zeros((len(offsets) - 1, STRONGEST + 2))
        for i in range(len(block)):
            own = saved[bounds[i]:bounds[i + 1]]
            if len(own):
                top = np.sort(own)[::-1][:STRONGEST]
                block[i, :len(top)] = top
                block[i, STRONGEST:] = own.mean(), np.log(len(own))
        rows.append(block)
    return np.concatenate(rows) if rows else np.zeros((0, STRONGEST + 2))


def _usual_wording(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(8 * COMMON, samples).as_bytes()[-COMMON:]
    except zstandard.ZstdError:  # too few texts to train on: take them as they are
        return b" ".join(samples)[-COMMON:]


def _beginnings(words: Counter) -> Counter:
    """How often each word beginning stands in a text."""
    found = Counter()
    for word, n in words.items():
        for end in range(3, min(len(word), 20) + 1):
            found[word[:end]] += n
    return found


def _telling_stems(ordinary: list[Counter], toxic: list[Counter]) -> list[str]:
    """Word beginnings that toxic texts use, or repeat, surely three times as often or more.

    A beginning grows while a longer one stands in nearly the same toxic texts,
    so ``idio`` gives way to ``idiot``.
    """
    seen = {}
    for side, texts in (("ordinary", ordinary), ("toxic", toxic)):
        seen[side, 1], seen[side, 2] = Counter(), Counter()
        for words in texts:
            found = _beginnings(words)
            seen[side, 1].update(found.keys())
            seen[side, 2].update(stem for stem, n in found.items() if n > 1)

    def surely_more(stem: str, times: int) -> bool:
        one, other = seen["toxic", times][stem] + 0.5, seen["ordinary", times][stem] + 0.5
        ratio = one * (len(ordinary) + 1) / (other * (len(toxic) + 1))
        return math.log(ratio) - 2.5 * math.sqrt(1 / one + 1 / other) > math.log(3)

    users = seen["toxic", 1]
    telling = {stem for times in (1, 2) for stem in seen["toxic", times] if surely_more(stem, times)}
    outgrown = {stem[:-1] for stem in telling if users[stem] > 0.8 * users[stem[:-1]]}
    return sorted(telling - outgrown, key=lambda stem: (users[stem], stem))


def _near_misses(words: Counter, stems: list[str]) -> list[str]:
    """The most usual ordinary word for each beginning that it shares with a toxic stem.

    With them in both dictionaries, only the whole stem counts as toxic.
    """
    wanted = {stem[:end] for stem in stems for end in range(1, len(stem))}
    chosen = []
    for word, _ in sorted(words.items(), key=lambda item: (-item[1], item[0])):
        found = wanted & {word[:end] for end in range(1, min(len(word), 20) + 1)}
        if found and not word.startswith(tuple(stems)):
            chosen.append(word)
            wanted -= found
    return chosen


def _dictionaries(texts: list[str], words: list[Counter], toxic: np.ndarray, size: int) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary.

    Most words of a toxic text are ordinary. So the toxic dictionary is the
    ordinary one and the word stems that toxic texts use far more often: the
    two differ on toxic wording alone.
    """
    ordinary_words = [w for w, y in zip(words, toxic) if not y]
    stems = _telling_stems(ordinary_words, [w for w, y in zip(words, toxic) if y])
    usual = _near_misses(Counter(w for found in ordinary_words for w in found), stems)
    ordinary = _coded(" ".join(["", *usual, ""])) + _usual_wording([_coded(t) for t, y in zip(texts, toxic) if not y])
    # In front, as matches are priced by their distance from the end: usual wording then costs the same in both.
    return _coded(" ".join(["", *stems, ""]))[-size:] + ordinary, ordinary


def train(texts: list[str], toxic: list[int], size: int = 8 << 10) -> Model:
    """Train on labelled texts.

    The curve is fitted on two halves, each scored with dictionaries of the
    other half, so that no text is judged by its own words. The model's
    dictionaries come from all texts.
    """
    label = np.asarray(toxic, dtype=bool)
    if not 0 < label.sum() < len(label):
        odds = np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5))
        return Model(b" ", b" ", np.zeros(STRONGEST + 2), np.array([odds] + [0.0] * (STRONGEST + 2)))
    words = [Counter(re.findall(r"[^\W\d_]+", t.lower())) for t in texts]
    half = np.array([zlib.crc32(t.encode()) % 2 for t in texts])
    x = np.zeros((len(texts), STRONGEST + 2))
    for k in (0, 1):
        learn, judge = np.flatnonzero(half != k), np.flatnonzero(half == k)
        pair = _dictionaries([texts[i] for i in learn], [words[i] for i in learn], label[learn], size)
        x[judge] = features(pa.array([texts[i] for i in judge], pa.large_string()), *pair)
    return Model(*_dictionaries(texts, words, label, size), *_logistic(x, label.astype(float)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[np.ndarray, np.ndarray]:
    """Newton steps for a ridge logistic regression."""
    centre = x.mean(axis=0)
    design = np.hstack([np.ones((len(x), 1)), x - centre])
    weights, penalty = np.zeros(design.shape[1]), ridge * np.eye(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -40, 40)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty
        weights += np.linalg.solve(hessian, design.T @ (y - p) - penalty @ weights)
    return centre, weights


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        most_labels: int = 4000) -> Model:
    """Train on up to ``most_labels`` labelled documents.

    They are chosen by a hash of their id, so every run takes the same and both
    labels keep their shares. Rows without a label or a document are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = known.orderBy(F.xxhash64("id"), "id", "toxic").limit(most_labels)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("text", "toxic").collect()
    rows.sort()
    return train([r.text for r in rows], [r.toxic for r in rows])


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``row`` (the input row as a struct) and ``score`` for every document.

    Nothing but the whole text enters a score. Empty and null texts get the
    score of a text without any window.
    """
    def compute(texts):
        return [pa.array(model.scores(features(texts, model.toxic, model.ordinary)))]

    return ft.map_texts(docs, text_col, compute, "score double")


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    return score(docs, model, text_col).where(F.col("score") < threshold).select("row.*")
