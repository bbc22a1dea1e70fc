"""Secrets in every version of every file, scanned once per distinct content.

Texts are addressed by their content. A ledger on shared storage records which content has been
scanned by which version of which rule, together with the findings. A scan reads only the pairs of
content and rule version that the ledger lacks, adds them, and joins the findings back to every
path that holds the content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.spans import Rule, content_key, match_spans, span_list
from revlens.llm.tables import stored

RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda _, part: F.length(part) >= 6, group=2),
    Rule("access", r"AKIA[A-Z0-9]{16,}+", lambda v, _: F.lit(True)),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", lambda v, _: F.lit(True)),
]
_SPANS = "array<struct<start:bigint,end:bigint>>"
_LEDGER = f"blob string, kind string, version int, spans {_SPANS}"


class Ledger:
    """Scanned contents and their findings, one row a content, rule and rule version.

    The folder ``path`` holds one Parquet folder a scan. A scan that fails midway leaves no
    complete folder, so its contents are scanned again the next time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def rows(self) -> DataFrame:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return self.spark.createDataFrame([], _LEDGER)
        return self.spark.read.schema(_LEDGER).parquet(self.path)

    def add(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)


def scan(documents: DataFrame, ledger: Ledger, rules: list[Rule] = RULES, path_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """``(path, base, spans)`` for every row, after scanning what the ledger lacks.

    Both arrays hold ``{start, rank, end, kind}`` in order and are equal here: each finding comes
    from a rule. A null text counts as empty. Paths may repeat, as a path has many versions, and
    may be null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    paths = documents.select(F.col(path_col), text.alias("text"), content_key(text).alias("blob"))
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    done = (ledger.rows().groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("done")))
    # One path stands for each content, so that its text is read once however many paths hold it.
    pick = F.xxhash64(path_col)
    unseen = stored(paths.select("blob", pick.alias("pick")).groupBy("blob").agg(F.min("pick").alias("pick"))
                    .join(done, "blob", "left")
                    .withColumn("due", F.when(F.col("done").isNull(), wanted).otherwise(F.array_except(wanted, "done")))
                    .where("size(due) > 0").drop("done"), "unseen-blobs")
    texts = paths.withColumn("pick", pick).join(unseen, ["blob", "pick"])
    found = (match_spans(texts.select(F.col("blob").alias("key"), "text", "due"), rules, due=F.col("due")["kind"]).where("accepted")
             .groupBy(F.col("key").alias("blob"), "kind").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    ledger.add(unseen.select("blob", F.inline("due")).join(found, ["blob", "kind"], "left")
               .select("blob", "kind", "version", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")))

    kinds = [r.kind for r in rules]
    findings = (ledger.rows().where(F.array_contains(wanted, F.struct("kind", "version")))
                .select("blob", "kind", F.explode("spans").alias("s")).select("blob", "kind", "s.*")
                .distinct().groupBy("blob").agg(span_list(kinds).alias("spans")))
    none = F.array().cast(findings.schema["spans"].dataType)
    joined = paths.select(path_col, "blob").join(findings, "blob", "left").withColumn("spans", F.coalesce("spans", none))
    return joined.select(path_col, F.col("spans").alias("base"), "spans")
