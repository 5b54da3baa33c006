"""Exact token counts of whole texts by a two-tier lookup of word lengths.

Words (with the blanks before them) are merged separately by the tokenizer,
so a text's count is the sum over its words.  Frequent words are looked up in
a table of bounded size that every task gets; the others are encoded once by
each worker and remembered there.  Words are never shuffled: a first pass over
all texts sends only each task's short list of its most frequent words.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.llm.common import SLICE_ROWS, map_texts, read_table, tokenizer_file

#: Words in the shared table, words that a task proposes for it, and words a worker remembers.
TABLE_WORDS, TASK_WORDS, WORKER_WORDS = 32_768, 4_096, 400_000

#: Characters up to which a word is remembered or proposed for the table.  In scripts
#: without blanks a whole paragraph is one word, hardly ever seen again.
KNOWN_LETTERS = 64

_BLANK = "▁"  # stands for a blank inside the vocabulary
_WORD = re.compile(" +[^ ]*")


@functools.cache
def load_processor(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@functools.cache
def splits_at_blanks(path: str) -> bool:
    """True when no piece reaches over the end of a word and blanks are kept as they are."""
    p = load_processor(path)
    pieces = (p.id_to_piece(i) for i in range(p.get_piece_size()))
    return p.normalize("a  b ") == f"{_BLANK}a{_BLANK * 2}b{_BLANK}" and not any(_BLANK in x.lstrip(_BLANK) for x in pieces)


def words_of(text: str) -> list[str]:
    """The words of a text without the one blank before each; further blanks stay in front.

    Encoding such a word gives its tokens within the text, since the
    tokenizer puts one blank before whatever it encodes.
    """
    text = text.replace(_BLANK, " ")
    if "  " not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ") if text else []
    return [w[1:] for w in _WORD.findall(" " + text)]


class WordLengths(dict):
    """Tokens per word; a word not known yet is encoded and, unless very long, remembered, up to a bound."""

    def __init__(self, path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.path, self.frequent = path, frequent

    def __missing__(self, word: str) -> int:
        n = len(load_processor(self.path).encode(word)) if word else self._blank()
        if len(word) > KNOWN_LETTERS:
            return n
        if len(self) >= WORKER_WORDS + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        self[word] = n
        return n

    def _blank(self) -> int:
        """Tokens of a lone blank, which an empty input would not show."""
        p = load_processor(self.path)
        return len(p.encode("a ")) - len(p.encode("a"))


_known: WordLengths | None = None


def worker_lengths(path: str, frequent: dict[str, int]) -> WordLengths:
    """This worker process's word lengths, kept from task to task."""
    global _known
    if _known is None or _known.path != path or _known.frequent is not frequent:
        _known = WordLengths(path, frequent)
    return _known


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = TABLE_WORDS) -> list[str]:
    """The words with the highest counts over all texts, from the lists of every task's own top words."""

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: Counter[str] = Counter()
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                for text in whole.column(0).slice(start, SLICE_ROWS).to_pylist():
                    words = words_of(text or "")
                    if max(map(len, words), default=0) > KNOWN_LETTERS:
                        words = [w for w in words if len(w) <= KNOWN_LETTERS]
                    tally.update(words)
                if len(tally) > WORKER_WORDS:
                    tally = Counter(dict(tally.most_common(WORKER_WORDS // 2)))
        best = tally.most_common(TASK_WORDS)
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in best], pa.string()), "n": pa.array([n for _, n in best], pa.int64())})

    lists = docs.select(F.col(text_col).cast("string")).mapInArrow(top, "word string, n long")
    best = lists.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r.word for r in best.collect()]


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's length: (id, n_bytes, n_tokens), without begin, end or added tokens.

    A null text counts as empty: zero bytes and tokens.  Repeated rows each
    give a row and an empty table gives none.  A model whose pieces reach over
    blanks, or that changes blanks, gets whole texts instead of words.
    """
    p = load_processor(model_file)
    by_word = splits_at_blanks(model_file)
    frequent = {w: len(p.encode(w)) for w in frequent_words(docs, text_col) if w} if by_word else {}
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def work(texts: list[str | None]) -> list:
        full = [t or "" for t in texts]
        if by_word:
            length = worker_lengths(model_file, shared.value).__getitem__
            counts = [sum(map(length, words_of(t))) for t in full]
        else:
            counts = [len(x) for x in load_processor(model_file).encode(full, num_threads=1)]
        return [[len(t.encode()) for t in full], counts]

    outputs = {"n_bytes": ("bigint", pa.int64()), "n_tokens": ("bigint", pa.int64())}
    return map_texts(docs, id_col, text_col, outputs, work)


def run_token_lengths(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
