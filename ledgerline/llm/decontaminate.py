"""Finding passages of test questions in documents.

The windows of every benchmark item (13 words in a row, or the whole item when
it is shorter) go into one Aho-Corasick automaton.  Texts are normalised to
lower-case words first; each word of the benchmark is one symbol of the
automaton's alphabet and any other word breaks a match, so a document is
scanned once, and a match names words whose place in the original is known.
"""

from __future__ import annotations

from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import ALNUM, FOLDED, Words, map_texts
from ledgerline.sources.tables import table_path

#: Symbols lie above the surrogates; Unicode has room for a million of them.
FIRST_SYMBOL = 0x10000

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(T.IntegerType())),
    T.StructField("spans", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
]


class Automaton:
    """All windows of ``items`` (pairs of id, if any, and text), ready to scan."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words = Words(pa.array([text for _, text in items], pa.string()), ALNUM, FOLDED)
        self.vocabulary = np.unique(words.hash)
        symbols = self.symbols(words.hash)
        found: dict[str, set[str]] = {}
        for k, (item, _) in enumerate(items):
            own = symbols[words.first[k] : words.first[k + 1]]
            text = own.astype("<u4").tobytes().decode("utf-32-le")
            for at in range(max(1, len(text) - window + 1)) if text else ():
                found.setdefault(text[at : at + window], set()).update([] if item is None else [item])
        self.tree = ahocorasick.Automaton()
        for text, ids in found.items():
            self.tree.add_word(text, (len(text), ids))
        self.tree.make_automaton()

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """A code point for each word; 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + FIRST_SYMBOL, 0)

    def scan(self, part: pa.RecordBatch, again: bool) -> list:
        """Counts, hit words, hit characters and items of each text; ``again``: add to an earlier scan's."""
        words = Words(part.column("text"), ALNUM, FOLDED)
        n, owner = len(part), words.owner
        covered = np.zeros(len(owner) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(n)]
        if again:
            self._earlier(part.column("row"), words, covered, items)
        # One empty symbol after each text keeps matches inside it.
        place = np.arange(len(owner)) + owner
        line = np.zeros(len(owner) + n, "<u4")
        line[place] = self.symbols(words.hash)
        if len(self.tree):
            for end, (length, ids) in self.tree.iter(line.tobytes().decode("utf-32-le")):
                doc = int(np.searchsorted(words.first + np.arange(n + 1), end, side="right")) - 1
                last = end - doc
                covered[last - length + 1] += 1
                covered[last + 1] -= 1
                items[doc] |= ids
        hit = np.cumsum(covered)[:-1] > 0
        runs, spans = [[] for _ in range(n)], [[] for _ in range(n)]
        for k in np.unique(owner[hit]):
            a, b = words.first[k], words.first[k + 1]
            edge = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]])))
            begins, ends = edge[::2], edge[1::2]
            runs[k] = edge.astype(np.int32)
            # Characters, not bytes: continuation bytes are not counted.
            chars = np.cumsum((words.data[words.starts[k] : words.starts[k + 1]] & 0xC0) != 0x80)
            at = np.stack([words.start[a + begins], words.end[a + ends - 1] - 1]) - words.starts[k]
            spans[k] = (chars[at] - [[1], [0]]).T.ravel().astype(np.int32)
        return [words.counts, pa.array(runs, pa.list_(pa.int32())), pa.array(spans, pa.list_(pa.int32())),
                pa.array([sorted(x) for x in items], pa.list_(pa.string()))]

    @staticmethod
    def _earlier(row: pa.Array, words: Words, covered: np.ndarray, items: list[set[str]]) -> None:
        """Take in what scans against other parts of the benchmark have found."""
        names = row.type.names
        for k, (runs, ids) in enumerate(zip(row.field(names.index("runs")).to_pylist(),
                                            row.field(names.index("items")).to_pylist(), strict=True)):
            for a, b in zip(runs[::2], runs[1::2], strict=True):
                covered[words.first[k] + a] += 1
                covered[words.first[k] + b] -= 1
            items[k] |= set(ids)


_built: dict[str, Automaton] = {}


def _automaton(name: str, items, window: int) -> Automaton:
    """The automaton of a broadcast list of items, built once in each worker process."""
    if name not in _built:
        _built.clear()
        _built[name] = Automaton(items.value, window)
    return _built[name]


#: What separates words: the ASCII characters that are neither letters nor digits.
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"


def benchmark_parts(benchmark: DataFrame, item: str, text: str, most_words: int, window: int) -> list[DataFrame]:
    """The benchmark in parts of about ``most_words`` words; usually one.

    A longer item is cut into pieces that share ``window - 1`` words with the next, so each of its
    windows lies whole in one piece.  Pieces are small against a part, which keeps parts even.
    """
    piece = max(1, most_words // 8)
    rows = benchmark.where(F.col(text).isNotNull())
    words = F.filter(F.split(text, SEPARATORS), lambda word: word != "")
    total = rows.agg(F.sum(F.size(words))).first()[0] or 0
    n = max(1, -(-total // most_words))

    def pieces(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)), F.lit(piece))
        cut = F.transform(starts, lambda at: F.array_join(F.slice(words, at, piece + window - 1), " "))
        return F.when(F.size(words) < piece + window, F.array(text)).otherwise(cut)

    # As a lambda's argument, the words of an item are split once and not for every piece.
    items = rows.select(F.col(item).cast("string").alias("item"), F.explode(F.flatten(F.transform(F.array(words), pieces))).alias("text"))
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k) for k in range(n)]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str, keep: list[str], *, item: str = "item_id",
                  item_text: str = "text", window: int = 13, most_words: int = 200_000) -> DataFrame:
    """Where documents hold passages of benchmark items.

    Returns ``row`` (the columns in ``keep``), ``n_words``, ``runs`` (first and last-plus-one
    word of each passage, flat), ``spans`` (the same in characters of the original text) and
    ``items`` (ids, sorted).  A benchmark beyond ``most_words`` words is scanned for in several
    passes, so the automaton's memory is bounded whatever the size of the benchmark or of one item.  NULL and
    wordless texts have no passages; items without a word match nothing; passages of items without
    an id are found, but ``items`` cannot name them; items that share an id count as one;
    repeated documents are each reported.
    """
    spark = docs.sparkSession
    parts = benchmark_parts(benchmark, item, item_text, most_words, window)
    frame = docs
    for k, part in enumerate(parts):
        items = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        last, again = k == len(parts) - 1, k > 0
        if again:
            held = ["row", "runs", "items"]
        elif last:
            held = keep
        else:
            frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text).alias("text"))
            held = ["row"]
        found = map_texts(frame, "text" if again or not last else text, held + ["text"] * (not last),
                          lambda name=uuid4().hex, items=items, again=again:
                          lambda part: _automaton(name, items, window).scan(part, again), FIELDS)
        if not last:
            frame = found.select("row.row", "row.text", "n_words", "runs", "spans", "items")
        else:
            frame = found.withColumn("row", F.col("row.row")) if again else found
    return frame


def contaminated(n_words: str = "n_words", runs: str = "runs"):
    """At least one word in twenty lies in a benchmark passage."""
    hit = hit_words(runs)
    return (hit > 0) & (20 * hit >= F.col(n_words))


def hit_words(runs: str = "runs"):
    odd = F.filter(runs, lambda x, i: i % 2 == 1)
    even = F.filter(runs, lambda x, i: i % 2 == 0)
    add = lambda xs: F.aggregate(xs, F.lit(0).cast("long"), lambda a, x: a + x)
    return add(odd) - add(even)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not mostly, or in a twentieth of their words, benchmark text."""
    found = find_passages(docs, benchmark, text, docs.columns)
    return found.where(~contaminated()).select("row.*")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark table, and whether that makes it contaminated."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    items = spark.read.parquet(table_path(source_dir, "benchmark"))
    found = find_passages(docs, items, "text", ["doc_id"])
    return found.select(
        "row.doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "spans")
