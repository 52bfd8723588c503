"""Ready corpus queries over a data folder: each takes a session and the folder's path.

The folder holds the tables documents (doc_id, text, lang, source, n_chars),
labels, pages, benchmark and embeddings as Parquet.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.contamination import contaminated
from barwise.llm.joins import broadcast_if_small
from barwise.llm.licenses import find_licenses
from barwise.llm.neighbours import nearest_neighbours
from barwise.llm.personal_data import PATTERNS, find_personal_data
from barwise.llm.pieces import encode_pieces
from barwise.llm.quality import fit_quality, held_out, score_quality
from barwise.llm.secrets import scan_secrets
from barwise.llm.similar import similarity_classes
from barwise.llm.spans import remove_repeated_spans
from barwise.llm.token_counts import count_tokens, piece_scores
from barwise.llm.urls import canonical_url, judge_urls, mark_listed, repeated_urls
from barwise.llm.vector_codes import compress_vectors
from barwise.session import stored

#: Sites that are always let in or kept out: host, path, verdict.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return remove_repeated_spans(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to use each page: by the site rules, else blocked if its URL is listed.

    Listed are the URLs that served the same html as a lower one, in order of host, path and URL, or that differ from
    it only in scheme, www. or m., tracking parameters and fragment. Pages without html are no copies of each other,
    and pages that the site rules block stand for no others.
    """
    pages = _table(spark, data_dir, "pages")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    judged = judge_urls(pages.select("page_id", "url", F.when(F.col("html") != "", F.xxhash64("html")).alias("content")), rules)
    # This table and the list made from it are read several times.
    judged = stored(judged, "judged-pages")
    usable = judged.filter("verdict = 'allow'").withColumn("canonical", canonical_url(F.col("url")))
    repeated = stored(repeated_urls(usable, "content").union(repeated_urls(usable, "canonical")), "repeated-urls")
    marked = mark_listed(judged, repeated)
    blocked = F.col("rule").isNull() & F.col("listed")
    return marked.select("page_id", "host", "path", "rule", F.when(blocked, "block").otherwise(F.col("verdict")).alias("verdict"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's ids, and a checksum of their decoded text."""
    encoded = encode_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), _piece_model())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts by kind, and all spans as kind:start:end."""
    found = scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    base = ["assign", "access", "hex"]
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_joined_spans(_of_kinds(*base)), 256).alias("base_sha256"), _joined_spans(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return find_licenses(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model, whose piece probabilities come from all documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, piece_scores(docs, _piece_model())).select("doc_id", "n_tokens")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its share found."""
    return contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document and its number of links."""
    return similarity_classes(_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector, its error and that of all vectors with its label, and a checksum of the codebooks."""
    coded, books = compress_vectors(_table(spark, data_dir, "embeddings"), keep=("label",))
    by_label = stored(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    joined = coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("same")))
    code = F.array_join(F.transform("codes", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts by kind, and all spans as kind:start:end."""
    found = find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_joined_spans(_of_kinds(*PATTERNS)), 256).alias("base_sha256"), _joined_spans(F.col("spans")).alias("spans"))
