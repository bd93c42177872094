"""How long documents are in tokens, and what any context limit would keep.

Documents are encoded once and only their lengths are counted.  The resulting
histogram is small, exact, and answers every question about a limit: running
sums from its long end give the documents and tokens beyond each length, so the
tokens left after cutting at a limit need no second pass over the texts.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import map_texts, stored
from ledgerline.sources.tables import table_path

#: How byte-pair vocabularies of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that is encoded apart.
LONG_SPACE = regex.compile(r"\p{White_Space}{2000,}")

#: Lengths are summed within blocks of this many, then over blocks.
BLOCK = 4096

_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks, loaded once in each worker process."""
    if ranks_file not in _encodings:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[ranks_file] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[ranks_file]


def count_tokens(coder: tiktoken.Encoding, text: str) -> int:
    """How many tokens ``text`` has.

    The splitting pattern overflows its stack on very long white space.  Before a word, a run is
    one piece but for its last character, which belongs to what follows; so such runs are encoded
    by themselves and the rest as usual.
    """
    n, at = 0, 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        n += len(coder.encode_ordinary(text[at : run.start()])) + len(coder._encode_single_piece(text[run.start() : end].encode()))
        at = end
    return n + len(coder.encode_ordinary(text[at:] if at else text))


def token_counts(docs: DataFrame, text: str, keep: list[str], ranks_file: str) -> DataFrame:
    """``row`` (the columns in ``keep``) and ``n_tokens`` of each text; NULL has none."""
    def make():
        coder = encoding(ranks_file)
        return lambda part: [np.fromiter((count_tokens(coder, t) if t else 0 for t in part.column("text").to_pylist()), np.int64, len(part))]

    return map_texts(docs, text, keep, make, [T.StructField("n_tokens", T.LongType())])


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row for each length that occurs, with sums over all shorter and longer documents.

    ``docs`` and ``tokens`` count this length alone; ``docs_up_to`` and ``tokens_up_to``
    count it and all shorter ones, ``docs_longer`` and ``tokens_longer`` all longer ones.
    ``tokens_cut`` is what remains in total when every document is cut at this length.
    An empty table gives no rows; NULL lengths are left out.
    """
    # Stored, because both the blocks and the lengths within them are read from it.
    counts = stored(lengths.where(F.col(length).isNotNull()).groupBy(F.col(length).alias("n_tokens")).agg(F.count("*").alias("docs")),
                    "length-counts")
    counts = (counts.withColumn("tokens", F.col("n_tokens") * F.col("docs")).withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    # Blocks are few even for very long documents; lengths within one are at most BLOCK.
    later = W.orderBy(F.desc("block")).rowsBetween(W.unboundedPreceding, -1)
    earlier = W.orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    blocks = counts.groupBy("block").agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t")).select(
        "block", *[F.coalesce(F.sum(c).over(w), none).alias(f"{c}_{side}")
                   for c in "dt" for side, w in (("before", earlier), ("after", later))])
    within = W.partitionBy("block").orderBy("n_tokens").rowsBetween(W.unboundedPreceding, 0)
    beyond = W.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(W.unboundedPreceding, -1)
    out = counts.join(blocks, "block").select(
        "n_tokens", "docs", "tokens",
        (F.sum("docs").over(within) + F.col("d_before")).alias("docs_up_to"),
        (F.sum("tokens").over(within) + F.col("t_before")).alias("tokens_up_to"),
        (F.coalesce(F.sum("docs").over(beyond), none) + F.col("d_after")).alias("docs_longer"),
        (F.coalesce(F.sum("tokens").over(beyond), none) + F.col("t_after")).alias("tokens_longer"))
    return out.withColumn("tokens_cut", F.col("tokens_up_to") + F.col("n_tokens") * F.col("docs_longer"))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit: documents that fit, and tokens left when the others are cut to it."""
    spark = histogram.sparkSession
    sums = histogram.agg(*[
        F.struct(F.coalesce(F.sum(F.when(F.col("n_tokens") <= limit, F.col("docs"))), F.lit(0)).alias("docs_fitting"),
                 F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("docs")), F.lit(0)).alias("tokens_cut")).alias(str(limit))
        for limit in limits])
    rows = F.explode(F.array(*[F.struct(F.lit(limit).cast("long").alias("context_limit"),
                                        F.col(f"`{limit}`.docs_fitting"), F.col(f"`{limit}`.tokens_cut")) for limit in limits]))
    return sums.select(rows.alias("x")).select("x.*") if limits else spark.createDataFrame([], "context_limit long, docs_fitting long, tokens_cut long")


def quantile(histogram: DataFrame, share: float) -> int | None:
    """The least length that at least this share of documents does not exceed."""
    return histogram.where(F.col("docs_up_to") >= share * (F.col("docs_up_to") + F.col("docs_longer"))).agg(F.min("n_tokens")).first()[0]


def token_lengths(spark: SparkSession, source_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Histogram of all documents' lengths in byte-pair tokens of a multilingual vocabulary."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return length_histogram(token_counts(docs, "text", ["doc_id"], ranks_file))
