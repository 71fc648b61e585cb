"""Lines repeated across documents, found with levelled sorted runs of line hashes.

A run is a table of line hashes with the number of documents that hold each and the
largest of their ids, bucketed and sorted by hash so that it merges with another run
without moving.  Documents arrive in batches from the largest doc_id down.  Each batch is
anti-joined with the runs so far: a line that none of them holds is met for the first time,
in the document that may keep it, and is settled.  Then the batch becomes a run of level 0.
``FANOUT`` runs of one level are compacted into one of the next, which keeps the number of
runs small however many batches there are.
"""

from __future__ import annotations

import uuid
from contextlib import closing

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.storage import documents, stored
from reelrank.session import work_path

FANOUT = 3
#: Batches of one call; each is a range of doc_id with about as many documents.
BATCHES = 6
BLANKS = b" \t\n\v\f\r"
KEY = ["h1", "h2"]


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, h1, h2): a 128-bit hash of each distinct long line of a document.

    A line counts without white space at its ends and with A-Z in lower case.
    """

    @F.pandas_udf("array<bigint>")
    def hashes(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            lines = {line.strip(BLANKS) for line in text.lower().split(b"\n") if len(line) >= min_chars}
            found = b"".join(xxhash.xxh3_128_digest(x) for x in lines if len(x.decode("utf-8", "replace")) >= min_chars)
            out.append(np.frombuffer(found, dtype="<i8"))
        return pd.Series(out)

    flat = docs.where("text IS NOT NULL").select("doc_id", hashes(F.col("text").cast("binary")).alias("flat"))
    at = F.explode(F.sequence(F.lit(0), F.size("flat") - 1, F.lit(2))).alias("at")
    return flat.where(F.size("flat") > 0).select("doc_id", "flat", at).select(
        "doc_id", F.get("flat", F.col("at")).alias("h1"), F.get("flat", F.col("at") + 1).alias("h2"))


class LineRuns:
    """The runs of one corpus, by level."""

    def __init__(self, spark: SparkSession):
        self.spark, self.levels = spark, [[]]
        self.names: list[str] = []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, run: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        placed = run.repartition(self.buckets, *KEY)
        placed.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", work_path(self.spark, name)).saveAsTable(name)
        self.names.append(name)
        return self.spark.table(name)

    def close(self) -> None:
        """Take the runs out of the session's catalogue; their files stay in the work folder."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def merged(self, runs: list[DataFrame] | None = None) -> DataFrame:
        """One row a hash over all given runs (default: every run)."""
        first, *more = runs or self.runs()
        for run in more:
            first = first.unionByName(run)
        return first.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of (doc_id, h1, h2); returns the hashes that no earlier batch held."""
        own = self._write(lines.groupBy(*KEY).agg(
            F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last_doc")))
        new = own
        for run in self.runs():
            new = new.join(run.hint("merge"), KEY, "left_anti")
        new = stored(new, "new-lines")
        self.levels[0].append(own)
        for level, runs in enumerate(self.levels):
            if len(runs) >= FANOUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self.merged(runs)))
                self.levels[level] = []
        return new


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """(doc_id, h1, h2): lines to drop, each held by at least ``min_documents`` documents.

    The document with the largest id keeps the line.
    """
    edges = docs.select(F.percentile_approx("doc_id", [i / BATCHES for i in range(1, BATCHES)], 1000)).first()[0] or []
    edges = [None, *sorted(set(edges)), None]
    with closing(LineRuns(docs.sparkSession)) as runs:
        return _repeated(docs, edges, runs, min_chars, min_documents)


def _repeated(docs: DataFrame, edges: list[int | None], runs: LineRuns, min_chars: int, min_documents: int) -> DataFrame:
    open_lines = []
    for low, high in reversed(list(zip(edges, edges[1:]))):
        part = docs.where("doc_id IS NOT NULL")
        part = part if low is None else part.where(F.col("doc_id") > low)
        part = part if high is None else part.where(F.col("doc_id") <= high)
        lines = stored(line_keys(part, min_chars), "lines")
        settled = runs.add(lines).select(*KEY, F.col("last_doc").alias("doc_id"))
        open_lines.append(lines.join(settled.hint("merge"), [*KEY, "doc_id"], "left_anti"))
    rest = open_lines[0]
    for lines in open_lines[1:]:
        rest = rest.unionByName(lines)
    common = runs.merged().where(F.col("documents") >= min_documents).select(*KEY)
    return stored(rest.join(common.hint("merge"), KEY, "left_semi").distinct(), "repeated-lines")


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` with ``kept`` (the text left), ``n_lines`` before and ``n_dropped``.

    A null or empty text is one empty line.  Rows that share a doc_id are one document
    when documents are counted, and each loses the same lines; rows without one are
    neither counted nor changed.  Other columns of ``docs`` stay, but for those named like the results.
    Texts are shuffled to their lines at every size: what is dropped grows with the corpus,
    so it is never sent to all tasks.
    """
    dropped = repeated_lines(docs, min_chars, min_documents).groupBy(F.col("doc_id").alias("dropped_from")).agg(
        F.collect_list("h1").alias("a"), F.collect_list("h2").alias("b"))

    @F.pandas_udf("kept string, n_lines bigint, n_dropped bigint")
    def drop(texts: pd.Series, firsts: pd.Series, seconds: pd.Series) -> pd.DataFrame:
        out = []
        for text, a, b in zip(texts, firsts, seconds):
            lines = (text or b"").split(b"\n")
            kept = lines
            if a is not None:
                gone = set(zip(a.tolist(), b.tolist()))
                kept = [x for x in lines if len(x) < min_chars or
                        tuple(np.frombuffer(xxhash.xxh3_128_digest(x.lower().strip(BLANKS)), dtype="<i8").tolist()) not in gone]
            out.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["kept", "n_lines", "n_dropped"])

    joined = docs.join(dropped.hint("merge"), docs["doc_id"] == dropped["dropped_from"], "left")
    cleaned = drop(docs["text"].cast("binary"), dropped["a"], dropped["b"])
    own = [docs[c] for c in docs.columns if c not in ("kept", "n_lines", "n_dropped")]
    return joined.select(*own, F.inline(F.array(cleaned)))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that five or more of them repeat, described by count and sha256."""
    return without_repeated_lines(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
