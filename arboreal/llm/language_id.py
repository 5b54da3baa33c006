"""Language identification by unigram pieces, summed over all segmentations.

The pieces are those of a fixed public vocabulary.  Each language gets a
probability for every piece, from how often the piece occurs in its texts.
A word's probability is the sum over all ways to cut it into pieces, by the
forward algorithm; a text's is the product over its words.
"""

from __future__ import annotations

import functools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.llm.common import SLICE_ROWS, map_texts, read_table, tokenizer_file
from arboreal.llm.token_counts import load_processor

UNKNOWN = "und"

#: Letters up to which a word is scored together with others and remembered.  Longer runs
#: of letters, as in texts without blanks, are read in blocks, with the same result.
WORD_LETTERS = 32

_WORD = re.compile(r"[^\W\d_]+")
_BLOCK = 1_024
_BLANK = "▁"
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_KNOWN_WORDS = 400_000
_WORDS_AT_ONCE = 25_000


@functools.cache
def letter_pieces(model_file: str) -> list[str]:
    """The lower-cased pieces made of letters, with or without the mark of a word's start."""
    p = load_processor(model_file)
    pieces = {p.id_to_piece(i).lower() for i in range(p.get_piece_size())}
    return sorted(x for x in pieces if x.removeprefix(_BLANK).isalpha() or x == _BLANK)


@functools.cache
def piece_hashes(model_file: str) -> pa.Array:
    return pa.array([_hash_of(x) for x in letter_pieces(model_file)], pa.uint64())


@functools.cache
def longest_piece(model_file: str) -> int:
    return max(map(len, letter_pieces(model_file)), default=1)


def _hash_of(piece: str) -> int:
    h = 0
    for c in piece:
        h = (h * int(_PRIME) + ord(c)) % (1 << 64)
    return h


def _pieces_at(letters: np.ndarray, model_file: str) -> np.ndarray:
    """``[w, i, k]``: the number of the piece of k + 1 letters that starts at letter i of row w, or -1."""
    rows, n = letters.shape
    hashes = np.zeros((rows, n, min(longest_piece(model_file), n)), np.uint64)
    for k in range(hashes.shape[2]):
        before = hashes[:, : n - k, k - 1] if k else np.uint64(0)
        hashes[:, : n - k, k] = before * _PRIME + letters[:, k:]
    found = pc.fill_null(pc.index_in(pa.array(hashes.ravel()), value_set=piece_hashes(model_file)), -1)
    return found.to_numpy(zero_copy_only=False).reshape(hashes.shape)


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def run_pieces(run: str, model_file: str) -> Iterator[np.ndarray]:
    """The pieces at each place of a long run of letters, block by block: (letter, length - 1)."""
    letters = _letters(_BLANK + run)
    for at in range(0, len(letters), _BLOCK):
        yield _pieces_at(letters[None, at : at + _BLOCK + longest_piece(model_file) - 1], model_file)[0, :_BLOCK]


def spans(words: list[str], model_file: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of equally long words, with the piece at each place: (word numbers, pieces).

    Each word is led by the mark of its start.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        n = int(lengths[group[0]]) if len(group) else 0
        for at in range(0, len(group), _WORDS_AT_ONCE):
            part = group[at : at + _WORDS_AT_ONCE]
            yield part, _pieces_at(_letters("".join(_BLANK + words[i] for i in part)).reshape(-1, n), model_file)


def learn_languages(docs: DataFrame, model_file: str, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """The languages and each piece's log probability in them, one row per piece.

    The table has one column per language, so its size follows the fixed
    vocabulary and not the texts.  The last row is for letters without a
    piece.  What no language's texts hold has the same chance in all, so that
    it speaks for none, however much text each has.  Texts without a language
    teach nothing; a null text is empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(piece_hashes(model_file))
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(size, np.int64))
        tallies: dict[str, Counter[str]] = defaultdict(Counter)

        def settle() -> None:
            for lang, tally in tallies.items():
                words, n = list(tally), np.fromiter(tally.values(), np.int64, len(tally))
                for part, pieces in spans(words, model_file) if words else ():
                    word, _, _ = places = np.nonzero(pieces >= 0)
                    totals[lang] += np.bincount(pieces[places], n[part[word]], size).astype(np.int64)
            tallies.clear()

        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    words = _WORD.findall((text or "").lower())
                    tallies[lang].update(w for w in words if len(w) <= WORD_LETTERS)
                    for run in (w for w in words if len(w) > WORD_LETTERS):
                        for pieces in run_pieces(run, model_file):
                            found, n = np.unique(pieces[pieces >= 0], return_counts=True)
                            totals[lang][found] += n
                if sum(map(len, tallies.values())) > _KNOWN_WORDS:
                    settle()
        settle()
        for lang, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "piece": pa.array(used, pa.int64()), "n": pa.array(n[used])})

    pairs = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string"), F.col(text_col).cast("string"))
    rows = pairs.mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.full((len(piece_hashes(model_file)) + 1, len(langs)), 0.5)
    counts[rows["piece"].to_numpy(int), np.searchsorted(langs, rows["lang"])] += rows["n"].to_numpy()
    if not langs:
        return langs, counts
    table, unseen = np.log(counts / counts.sum(axis=0)), (counts == 0.5).all(axis=1)
    table[unseen] = table[unseen].min(axis=1, keepdims=True)
    return langs, table


def word_scores(words: list[str], table: np.ndarray, model_file: str) -> np.ndarray:
    """Log probability of each word in each language, over all its segmentations.

    The sums are scaled up at each letter by the root of the least chance, so
    that neither the rarest nor the most common word leaves a double's range.
    """
    chances, log_scale = np.exp(table), -table.min(axis=0) / 2
    out = np.empty((len(words), table.shape[1]))
    for part, pieces in spans(words, model_file):
        n = pieces.shape[1]
        forward = np.zeros((n + 1, len(part), table.shape[1]))
        forward[0] = 1
        for end in range(1, n + 1):
            for k in range(min(pieces.shape[2], end)):
                found = pieces[:, end - k - 1, k]
                rows = np.flatnonzero(found >= 0) if k else np.arange(len(part))  # a letter without a piece, -1, has the last row's chance
                forward[end, rows] += forward[end - k - 1, rows] * (chances[found[rows]] * np.exp((k + 1) * log_scale))
        out[part] = np.log(forward[n]) - n * log_scale
    return out


def run_score(run: str, table: np.ndarray, model_file: str) -> np.ndarray:
    """Log probability of a long run of letters in each language, over all its segmentations.

    ``ahead[j]`` sums what has been segmented up to j letters from here.  It
    is carried from letter to letter and from block to block, and scaled at
    each letter so that no run is too long for a double.
    """
    longest, nothing = longest_piece(model_file), len(table)
    chances = np.vstack([np.exp(table), np.zeros(table.shape[1])])
    ahead, total = np.zeros((longest, table.shape[1])), np.zeros(table.shape[1])
    ahead[0] = 1
    for pieces in run_pieces(run, model_file):
        places = np.full((len(pieces), longest), nothing)
        places[:, : pieces.shape[1]] = np.where(pieces >= 0, pieces, nothing)
        places[pieces[:, 0] < 0, 0] = nothing - 1  # a letter without a piece has the table's last row
        for steps in chances[places]:
            here = ahead[0] * steps
            ahead[:-1], ahead[-1] = ahead[1:], 0
            ahead += here
            size = ahead.max(axis=0)
            ahead /= size
            total += np.log(size)
    return np.log(ahead[0]) + total


class WordScores(dict):
    """Row numbers of the words that a worker has scored, with the scores."""

    def __init__(self, table: np.ndarray, model_file: str):
        super().__init__()
        self.table, self.model_file, self.scores = table, model_file, np.empty((0, table.shape[1]))

    def add(self, words: set[str]) -> None:
        if len(self) > _KNOWN_WORDS:
            self.clear()
            self.scores = self.scores[:0]
        new = list(words - self.keys())
        if new:
            self.scores = np.vstack([self.scores, word_scores(new, self.table, self.model_file)])
            self.update(zip(new, range(len(self), len(self) + len(new)), strict=True))


def identify(docs: DataFrame, langs: list[str], table: np.ndarray, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's most likely language and its probability among all: (id, lang_pred, score).

    A null text or one without letters is ``und`` with score 0, and so is
    every text if no language was learned.  Very long texts and runs of
    letters are scored whole, in proportion to their length.  Equal chances go to the first
    language by name.  Repeated rows each give a row; an empty table none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def work(texts: list[str | None]) -> list:
        known = worker_scores(shared.value, model_file)
        lists = [_WORD.findall((t or "").lower()) for t in texts]
        lists = [x if langs and any(c.isalpha() for w in x for c in w) else [] for x in lists]
        runs = [[w for w in x if len(w) > WORD_LETTERS] for x in lists]
        lists = [[w for w in x if len(w) <= WORD_LETTERS] if long else x for x, long in zip(lists, runs, strict=True)]
        flat = list(chain.from_iterable(lists))
        known.add(set(flat))
        rows = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
        names, chances, at = [], [], 0
        for words, long in zip(lists, runs, strict=True):
            if not words and not long:
                names.append(UNKNOWN)
                chances.append(0.0)
                continue
            total = known.scores[rows[at : at + len(words)]].sum(axis=0)
            total += sum(run_score(run, shared.value, model_file) for run in long)
            at += len(words)
            best = int(total.argmax())
            names.append(langs[best])
            chances.append(float(1 / np.exp(total - total[best]).sum()))
        return [names, chances]

    outputs = {"lang_pred": ("string", pa.string()), "score": ("double", pa.float64())}
    return map_texts(docs, id_col, text_col, outputs, work)


_known: WordScores | None = None


def worker_scores(table: np.ndarray, model_file: str) -> WordScores:
    """This worker process's scored words, kept from task to task."""
    global _known
    if _known is None or _known.table is not table or _known.model_file != model_file:
        _known = WordScores(table, model_file)
    return _known


def run_language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by a checksum of the id, teaches nothing."""
    docs, pieces = read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    langs, table = learn_languages(docs.where(~held_out), pieces)
    return identify(docs, langs, table, pieces).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
