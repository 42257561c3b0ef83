"""The operators applied to whole tables, each query taking (spark, folder of the tables)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.decontamination import find_leaks
from platewise.llm.exact_copies import mark_copies
from platewise.llm.language import identify, learn_languages
from platewise.llm.manifest import check_rows
from platewise.llm.ngram_join import near_duplicates
from platewise.llm.packing import pack_documents
from platewise.llm.periodic_runs import shorten_runs
from platewise.llm.quality import rate, train
from platewise.llm.scoring import score_documents
from platewise.llm.substring_dedup import remove_repeats
from platewise.llm.token_codes import read_tokens, write_tokens
from platewise.llm.urls import judge_urls
from platewise.llm.vector_search import nearest
from platewise.session import checkpoint_root, new_run_dir
from platewise.sources.tables import read_table


def vocabulary(file: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), size=4, num=85, den=100)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words lost per document when runs of 13 words seen in earlier documents go."""
    left = remove_repeats(read_table(spark, sf_dir, "documents"), size=13) \
        .select("doc_id", "n_words", "n_removed", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest()
                    for t in batch.column("text").to_pylist()]
            yield batch.select(["doc_id", "n_words", "n_removed"]) \
                .append_column("kept_sha256", pa.array(kept, pa.string()))

    return left.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def token_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as byte-level token ids and read every document back."""
    path = new_run_dir(spark, "token-file", root=checkpoint_root(spark))
    write_tokens(read_table(spark, sf_dir, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return read_tokens(spark, path) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents cut and placed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json")) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                "sequence_id", "offset")


def fold(column: str, parts: int) -> Column:
    """A stable part number of a document, from the checksum of its id."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(parts))


def text_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document under a model of nine tenths of them."""
    return score_documents(read_table(spark, sf_dir, "documents"), fold("doc_id", 10) == 0,
                           vocabulary("piece_bpe_32k.model"))


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(True))
    model = train(docs, read_table(spark, sf_dir, "labels"), ~held_out)
    return rate(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(True))
    return identify(docs, learn_languages(docs.filter(~held_out))) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


#: Hosts and paths that are always crawled or never.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to keep, by their URL."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10, scale=1024.0)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of every group of equal texts stays: the one with the largest id."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def changed_rows(docs: DataFrame) -> DataFrame:
    """Check every document against the manifest of the table.

    `n_chars` is the value that the manifest was built with, `n_chars_now` the one found today.
    """
    return check_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"n_chars": "n_chars_now"}) \
        .select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
                "folded_root", "verified")


def word_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words per document: the one repeated most often, and digests of all."""
    most = F.expr("""get(array_sort(runs, (a, b) -> case
        when a.length * b.period > b.length * a.period then -1
        when a.length * b.period < b.length * a.period then 1
        when a.start != b.start then if(a.start < b.start, -1, 1)
        else if(a.period < b.period, -1, if(a.period > b.period, 1, 0)) end), 0)""")
    listed = F.expr(r"""concat_ws('', transform(
        runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')))""")
    return shorten_runs(docs.select("doc_id", "text")) \
        .select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
                F.sha2(listed, 256).alias("runs_sha256"),
                F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256")) \
        .select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                "runs_sha256", "collapsed_sha256")
