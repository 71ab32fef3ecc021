"""Align the tokens of two tokenizers on the bytes of texts, with sparse incidence matrices."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHUNK = 1 << 20  # characters of text that are worked on at once, whole texts
MOST_WORDS = 300_000  # different words whose alignment a task remembers
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class Csr(NamedTuple):
    """A sparse matrix of ones in compressed rows: row ``i`` has its ones at ``columns[starts[i]:starts[i + 1]]``."""
    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Csr:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return Csr(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)


def product(left: Csr, right: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of all entries of ``left @ right`` that are not zero, by Gustavson's row products.

    A row of the product is the sum of those rows of ``right`` that the row of ``left`` names.
    """
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    ends = np.cumsum(sizes)
    named = np.arange(len(rows)) + np.repeat(right.starts[left.columns] - ends + sizes, sizes)
    cells = rows * right.width + right.columns[named]
    if np.any(cells[1:] < cells[:-1]):
        cells.sort()
    first = np.flatnonzero(np.concatenate((cells[:1] >= 0, cells[1:] != cells[:-1])))
    return *divmod(cells[first], max(right.width, 1)), np.diff(first, append=len(cells))


def on_bytes(lengths: np.ndarray) -> Csr:
    """Which bytes each of the tokens that make up a text covers."""
    starts = np.concatenate(([0], np.cumsum(lengths)))
    return Csr(starts, np.arange(starts[-1]), int(starts[-1]))


class Links(NamedTuple):
    """Links between two rows of tokens over the same bytes, as positions of tokens."""
    overlap: tuple[np.ndarray, np.ndarray, np.ndarray]  # tokens that share bytes, and how many
    ends: tuple[np.ndarray, np.ndarray]                 # those of them that end together
    groups: tuple[Csr, Csr]                             # the group of each token; groups lie between common ends

    def in_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that share a group."""
        return product(self.groups[0], self.groups[1].transposed())[:2]


def link(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Links:
    """Links between the tokens of two tokenizers, given their lengths in bytes, of the same sum."""
    a, b = on_bytes(a_lengths), on_bytes(b_lengths)
    i, j, shared = product(a, b.transposed())
    together = a.starts[i + 1] == b.starts[j + 1]
    cuts = a.starts[i[together] + 1]
    groups = tuple(Csr(np.arange(len(m.starts)), np.searchsorted(cuts, m.starts[1:]), len(cuts)) for m in (a, b))
    return Links((i, j, shared), (i[together], j[together]), groups)


def byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in byte-level vocabularies: visible Latin-1 as it is, other bytes from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """A byte-level BPE tokenizer (A) and a sentencepiece model (B), with the bytes of their tokens."""

    def __init__(self, a_json: str, b_model: bytes):
        os.environ["RAYON_NUM_THREADS"] = "1"  # Spark runs a task on each core
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab(with_added_tokens=False).items():
            self.a_bytes[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        # Encodes as ``a`` does and faster, but fails on very long white space.
        special = {t.content for t in self.a.get_added_tokens_decoder().values()}
        ranks = {token: i for i, token in enumerate(self.a_bytes) if token and self.a.id_to_token(i) not in special}
        self.fast_a = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.by_words = not any(re.search("[^▁]▁", p) for p in pieces)

    def words(self, text: str) -> list[str]:
        """Parts of a text, each without the space before it, that both tokenizers encode apart from each other.

        A part starts at every space that follows no white space. Tokenizer A cuts there, and no piece of B has a
        space after another character.
        """
        if not self.by_words:
            return [text]
        if WHITE_BEFORE_SPACE.search(text) or text.startswith(" "):
            return [part[1:] for part in PART_START.split(" " + text)]
        return text.split(" ")

    def encode(self, words: list[str]) -> tuple[list[str], Tokens, Tokens]:
        """The words, in an order of its own, and the tokens of a space and each; words that a tokenizer changes have none.

        Words without white space are encoded as one text.
        """
        plain = [w for w in words if w and not WHITE.search(w)] if self.by_words else []
        text = " ".join(plain)
        a, b = self.fast_a.encode_ordinary(" " + text) if plain else [], self.b.encode(text, num_threads=1)
        given = (" " + text).encode() if plain else b""
        if not b"".join([self.a_bytes[i] for i in a]) == given == b"".join([self.b_bytes[i] for i in b]):
            plain, a, b = [], [], []
        ends = np.cumsum(np.array([1 + len(w.encode()) for w in plain], np.int64))
        a, b = (Tokens(np.array(ids, np.int64), np.searchsorted(ends, np.cumsum(sizes[ids]) if ids else []))
                for ids, sizes in ((a, self.a_sizes), (b, self.b_sizes)))

        done = set(plain)
        others = [w for w in words if w not in done]
        a_lists = [e.ids for e in self.a.encode_batch_fast([" " + w for w in others], add_special_tokens=False)]
        space = [self.b.piece_to_id("▁")]  # the model adds no space to an empty text
        b_lists = [ids if word else space for ids, word in zip(self.b.encode(others, num_threads=1), others)]
        for k, word in enumerate(others):
            given = b" " + word.encode()
            if not b"".join([self.a_bytes[i] for i in a_lists[k]]) == given == b"".join([self.b_bytes[i] for i in b_lists[k]]):
                a_lists[k], b_lists[k] = [], []
        return plain + others, a.extended(a_lists, len(plain)), b.extended(b_lists, len(plain))


class Tokens(NamedTuple):
    """Token numbers of one word after another, and the position of each token's word."""
    ids: np.ndarray
    words: np.ndarray

    def extended(self, lists: list[list[int]], first: int) -> Tokens:
        return Tokens(np.concatenate((self.ids, np.array([i for ids in lists for i in ids], np.int64))),
                      np.concatenate((self.words, np.repeat(np.arange(first, first + len(lists)), [len(ids) for ids in lists]))).astype(np.int64))


# How byte-level BPE splits a text before it merges: short endings, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = re.compile(r"\s")
WHITE_BEFORE_SPACE = re.compile(r"\s ")
PART_START = re.compile(r"(?<=\S)(?= )")


class Aligned:
    """Alignments of the words met so far: counts per word, groups as text, and links as pairs of token numbers."""

    def __init__(self, tokenizers: Tokenizers, pairs: PairCounts | None):
        self.tokenizers, self.pairs = tokenizers, pairs
        self.texts = [f"{mark}{i}" for mark in MARKS for i in range(len(self.tokenizers.a_bytes))] if pairs else []
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((len(COUNTS), 0), np.int64)
        self.link_keys, self.link_words = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def of_texts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words of the texts, text by text, and where each text's words start."""
        found = [self.tokenizers.words(t) for t in texts]
        new = list(set().union(*found).difference(self.numbers))
        if new:
            self.learn(new)
        starts = np.cumsum([0, *map(len, found)])
        return np.concatenate([np.array(list(map(self.numbers.__getitem__, words)), np.int64) for words in found]), starts

    def learn(self, words: list[str]) -> None:
        words, a, b = self.tokenizers.encode(words)
        known = len(self.numbers)
        self.numbers.update(zip(words, range(known, known + len(words))))
        links = link(self.tokenizers.a_sizes[a.ids], self.tokenizers.b_sizes[b.ids])
        i, j = links.ends
        keys, of = a.ids[i] << 32 | b.ids[j], a.words[i]
        cuts = np.unique(links.groups[0].columns, return_index=True)[1]
        count, best = self.pairs.look_up(keys) if self.pairs else (np.zeros(len(keys)),) * 2
        per_word = [np.bincount(found, weights, len(words)).astype(np.int64) for found, weights in (
            (a.words, None), (b.words, None), (a.words[cuts], None), (of, None), (of, best), (of, count))]
        self.counts = np.hstack((self.counts, per_word))
        if self.pairs:
            self.groups += self.groups_as_text(a, b, links.groups, len(words))
        else:
            self.link_keys = np.concatenate((self.link_keys, keys))
            self.link_words = np.concatenate((self.link_words, of + known))

    def groups_as_text(self, a: Tokens, b: Tokens, groups: tuple[Csr, Csr], count: int) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for the tokens of each word."""
        ids, words = np.concatenate((a.ids, b.ids)), np.concatenate((a.words, b.words))
        sides = np.concatenate((2 * groups[0].columns, 2 * groups[1].columns + 1))
        order = np.argsort(sides, kind="stable")
        ids, words, sides = ids[order], words[order], sides[order]
        before = np.concatenate(([-1], sides[:-1]))
        marks = np.where(sides == before, 0, np.where(sides % 2, 1, np.where(words != np.concatenate(([-1], words[:-1])), 3, 2)))
        found = "".join([self.texts[k] for k in (marks * len(self.tokenizers.a_bytes) + ids).tolist()]).split(MARKS[3])[1:]
        texts = [""] * count
        for word, text in zip(words[marks == 3].tolist(), found):
            texts[word] = text
        return texts


MARKS = ",|;\n"  # before a further token of a side, a group's first B token, a further group, and a word


class PairCounts(NamedTuple):
    """How often pairs of token numbers are linked, sorted by key (A's number in the upper half), and the best of each B."""
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, keys)
        return self.counts[at], self.best[at]


def tokenizer_files(folder: str | None) -> tuple[str, bytes]:
    """Both vocabularies, read where the job is started (2 MB); tasks get them from there."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_BPE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_BPE), "rb") as b:
        return a.read(), b.read()


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch in runs of about ``CHUNK`` characters, each with its first position."""
    texts, first, size = [], 0, 0
    for text in batch.column(1).to_pylist():
        texts.append(text)
        size += len(text)
        if size >= CHUNK:
            yield first, texts
            texts, first, size = [], first + len(texts), 0
    if texts:
        yield first, texts


def _map(df: DataFrame, id_col: str, text_col: str, run: Callable, schema) -> DataFrame:
    return df.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text")).mapInArrow(run, schema)


def pair_counts(df: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often tokens ``a`` and ``b`` end together in all texts (``n``).

    One of two tokens that end together is an end of the other, so there are at most as many pairs as the tokens
    of both vocabularies have bytes, half a million, whatever the size of the corpus.
    """
    files = df.sparkSession.sparkContext.broadcast(tokenizer_files(tokenizer_dir))

    def run(batches):
        words = Aligned(Tokenizers(*files.value), None)
        times = np.zeros(0, np.int64)

        def sums():
            keys, at = np.unique(words.link_keys, return_inverse=True)
            n = np.bincount(at, times[words.link_words], len(keys)).astype(np.int64)
            return pa.RecordBatch.from_pydict({"a": keys >> 32, "b": keys & 0xFFFFFFFF, "n": n})

        for batch in batches:
            for _, texts in _chunks(batch):
                texts = [t for t in texts if t]
                if not texts:
                    continue
                numbers, starts = words.of_texts(texts)
                changed = words.counts[0][numbers] == 0
                if changed.any():  # a text that a tokenizer changes has no tokens at all
                    numbers = numbers[~np.repeat(np.logical_or.reduceat(changed, starts[:-1]), np.diff(starts))]
                times = np.concatenate((times, np.zeros(len(words.numbers) - len(times), np.int64)))
                times += np.bincount(numbers, minlength=len(times))
                if len(times) > MOST_WORDS:
                    yield sums()
                    words.forget()
                    times = np.zeros(0, np.int64)
        yield sums()

    return _map(df, id_col, text_col, run, "a long, b long, n long").where("n > 0").groupBy("a", "b").agg(F.sum("n").alias("n"))


def align_tokens(df: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, after a space, with two tokenizers and align the tokens on its bytes.

    Byte offsets where tokens of both end cut the tokens into groups. Returns one row per input row: its id, the
    tokens of each tokenizer (``n_a``, ``n_b``), ``n_groups``, ``n_links`` (pairs of tokens that end together),
    ``n_best`` (links whose pair of token numbers is linked most often of all with its B token in the whole corpus,
    ties included), ``count_sum`` (how often the pairs are linked in the corpus, summed over the links) and
    ``groups``: ``a1,a2|b1;a3|b2,b3`` for token numbers in order.

    Null and empty texts, and those whose bytes a tokenizer changes, have no tokens: counts are zero and ``groups``
    is empty. Repeated rows count each time. ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``. Each
    task encodes a word once and remembers it.
    """
    spark = df.sparkSession
    table = pair_counts(df, tokenizer_dir, id_col, text_col).toPandas().sort_values(["a", "b"])  # bounded, see pair_counts
    best = table["n"] == table.groupby("b")["n"].transform("max")
    known = PairCounts((table["a"].to_numpy(np.int64) << 32) | table["b"].to_numpy(np.int64), table["n"].to_numpy(np.int64), best.to_numpy(np.int64))
    shared = spark.sparkContext.broadcast((tokenizer_files(tokenizer_dir), tuple(known)))
    schema = StructType([StructField(id_col, df.schema[id_col].dataType), *(StructField(c, LongType()) for c in COUNTS),
                         StructField("groups", StringType())])

    def run(batches):
        files, pairs = shared.value
        words = Aligned(Tokenizers(*files), PairCounts(*pairs))
        for batch in batches:
            for first, texts in _chunks(batch):
                counts, groups = np.zeros((len(COUNTS), len(texts)), np.int64), [""] * len(texts)
                filled = [k for k, t in enumerate(texts) if t]
                if filled:
                    numbers, starts = words.of_texts([texts[k] for k in filled])
                    per_word = words.counts[:, numbers]
                    whole = np.minimum.reduceat(per_word[0], starts[:-1]) > 0
                    counts[:, filled] = np.add.reduceat(per_word, starts[:-1], axis=1) * whole
                    listed = numbers.tolist()
                    for k, good, start, end in zip(filled, whole, starts, starts[1:]):
                        if good:
                            groups[k] = ";".join([words.groups[n] for n in listed[start:end]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *map(pa.array, counts), pa.array(groups, pa.string())], names=schema.fieldNames())
                if len(words.numbers) > MOST_WORDS:
                    words.forget()

    return _map(df, id_col, text_col, run, schema)
