"""Secrets in texts, found through a ledger of content-addressed blobs.

Every version of a document is named by a checksum of its text. The ledger
holds the findings of each blob under each version of the rules. A scan reads
only blobs that the ledger lacks, and joins the findings back to all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.words import slices
from barwise.session import scratch_path

#: Kind, pattern, the group that is the secret, and the characters it needs at least.
RULES = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    # With its body: up to the end line, or as far as encoded lines follow if the text breaks off before it.
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]|-(?!----))*-----END [A-Z ]*PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{16,})*)", 0, 1),
]
#: To be changed with the rules, so that known blobs are scanned again.
RULES_VERSION = "2"

_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str, rules: list[tuple] = RULES) -> list[dict]:
    """Spans of all findings by start, then in the order of the rules; ends are exclusive."""
    found = [(match.start(), order, match.end(), kind)
             for order, (kind, pattern, group, least) in enumerate(rules)
             for match in re.compile(pattern, re.ASCII).finditer(text) if match.end(group) - match.start(group) >= least]
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def _ledger(docs: DataFrame, path: str) -> DataFrame:
    schema = f"blob string, rules_version string, spans {_SPANS}"
    try:
        return docs.sparkSession.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return docs.sparkSession.createDataFrame([], schema)


def scan_secrets(docs: DataFrame, ledger_path: str | None = None, rules: list[tuple] = RULES,
                 rules_version: str = RULES_VERSION) -> DataFrame:
    """Add spans to ``docs``, which has a column text: the kind, start and end of each secret in it.

    Findings of new blobs are appended to the ledger at ``ledger_path``, a
    folder that all executors share; without one the ledger serves this call only. Equal texts
    are one blob and scanned once. Texts that are NULL count as empty and have no spans. A column
    named spans is replaced. If a run stops while it writes, the ledger keeps its earlier state.
    """
    path = ledger_path or scratch_path(docs.sparkSession, "secret-ledger")
    keyed = docs.drop("spans").withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))
    known = _ledger(docs, path).filter(F.col("rules_version") == rules_version)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            spans = [find_secrets(text, rules) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["blob"], pa.array(spans, kind)], ["blob", "spans"])

    unseen = keyed.select("blob", F.coalesce("text", F.lit("")).alias("text")).join(known.select("blob"), "blob", "left_anti")
    unseen = unseen.groupBy("blob").agg(F.first("text").alias("text"))
    scanned = unseen.mapInArrow(scan, f"blob string, spans {_SPANS}").withColumn("rules_version", F.lit(rules_version))
    scanned.select("blob", "rules_version", "spans").write.mode("append").parquet(path)

    ledger = _ledger(docs, path).filter((F.col("rules_version") == rules_version) & (F.size("spans") > 0))
    found = keyed.join(ledger.select("blob", "spans"), "blob", "left").drop("blob")
    return found.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS)))


def mask_spans(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """Replace each span of ``text`` by ``mark``; spans that overlap get one mark."""
    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, done.at + 1, span.start - done.at)
        return F.when(span.start >= done.at, F.struct(span.end.alias("at"), F.concat(done.out, before, F.lit(mark)).alias("out"))).otherwise(
            F.struct(F.greatest(done.at, span.end).alias("at"), done.out.alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, start, step, lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
