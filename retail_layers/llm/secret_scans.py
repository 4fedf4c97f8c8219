"""Secret scans over every version of a text, with a ledger of what has been scanned.

Each different text (a blob, named by its SHA-256) is scanned once for each version of a
rule. The ledger keeps the scanned pairs and their findings, so a later run reads only blobs
or rule versions it has not seen, and findings are joined back to every row with that text.
All of it is made of built-in SQL functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_layers.llm.common import read_table, stored
from retail_layers.session import fresh_dir


class Rule(NamedTuple):
    """A pattern, the group that holds the secret, and its least length.

    ``strict`` is the pattern with that length built in, for replacing.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    strict: str

    @property
    def name(self) -> str:
        """What the ledger records; a changed rule needs a new version."""
        return f"{self.kind}@{self.version}"


ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Runs of hex digits and access keys hold no shorter match, so their patterns state the length.
RULES = (
    Rule("assign", 1, ASSIGNED + r"([A-Za-z0-9+/_.=-]+)", 2, 8, ASSIGNED + r"[A-Za-z0-9+/_.=-]{8,}"),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}", 0, 16, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32, r"[0-9a-f]{32,}"),
)
LEDGER_SCHEMA = "blob string, scanned array<string>, findings array<struct<rule: string, start: long, end: long>>"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows; a ledger that was never written is empty."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Scan each blob (blob, text, due) for the rules that are due on it: one ledger row each.

    A text is split at a rule's matches; the lengths of the parts and matches up to a match
    add up to its place. Blobs arrive partitioned by their hash, so nothing is shuffled here.
    """
    def matched(rule: Rule) -> Column:
        found = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.least).alias("least"),
            F.arrays_zip(F.transform(F.split("text", rule.pattern, -1), F.char_length).alias("gap"),
                         F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)).alias("secret")
                         ).alias("parts"))
        return F.when(F.array_contains("due", rule.name) & F.col("text").rlike(rule.pattern), found)

    parts = (blobs.select("blob", "due", F.explode_outer(F.array_compact(F.array(*map(matched, rules)))).alias("hit"))
             .select("blob", "due", "hit.rule", "hit.least", F.posexplode_outer("hit.parts").alias("i", "part")))
    width = F.coalesce(F.char_length("part.match"), F.lit(0))
    end = F.sum(F.col("part.gap") + width).over(Window.partitionBy("blob", "rule").orderBy("i"))
    span = F.struct("rule", (F.col("end") - width).alias("start"), "end")
    return (parts.withColumn("end", end)
            .groupBy("blob").agg(F.first("due").alias("scanned"), F.collect_list(
                F.when(F.char_length("part.secret") >= F.col("least"), span)).alias("findings")))


def find_secrets(versions: DataFrame, ledger: str, text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``blob`` and ``secrets`` to every version, scanning only what the ledger lacks.

    ``secrets`` lists (rule, start, end) in code points, end exclusive, by start and then in the
    order of ``rules``; it is empty for clean, empty and null texts (null counts as empty). All
    rows and columns stay; input columns named ``blob`` or ``secrets`` are replaced. The scan is
    added to ``ledger`` in one commit: a run that stops earlier leaves the ledger as it was.
    """
    spark = versions.sparkSession
    names = F.array(*(F.lit(rule.name) for rule in rules))
    content = F.coalesce(F.col(text), F.lit(""))
    seen = (read_ledger(spark, ledger).groupBy("blob")
            .agg(F.flatten(F.collect_list("scanned")).alias("seen")))
    due = F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))
    unseen = (versions.select(F.sha2(content, 256).alias("blob"), content.alias("text")).dropDuplicates(["blob"])
              .join(seen, "blob", "left").withColumn("due", due).where(F.size("due") > 0))
    scan_blobs(unseen, rules).write.mode("append").parquet(ledger)

    found = (read_ledger(spark, ledger).select("blob", F.explode("findings").alias("hit"))
             .where(F.array_contains(names, F.col("hit.rule")))
             .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
                 "hit.start", F.array_position(names, F.col("hit.rule")).alias("place"), "hit.end"))).alias("hits")))
    spans = F.transform("hits", lambda hit: F.struct(
        F.element_at(names, hit["place"].cast("int")).alias("rule"), hit["start"].alias("start"), hit["end"].alias("end")))
    lookup = stored(found.select("blob", spans.alias("secrets")), "secret-findings")
    return (versions.drop("secrets").withColumn("blob", F.sha2(content, 256)).join(lookup, "blob", "left")
            .withColumn("secrets", F.coalesce("secrets", F.array().cast(lookup.schema["secrets"].dataType))))


def redact(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Replace every secret, with the name it is assigned to, by ``<secret>``."""
    out = F.col(text) if isinstance(text, str) else text
    for rule in rules:
        out = F.regexp_replace(out, F.lit(rule.strict), F.lit("<secret>"))
    return out


def document_secrets(spark: SparkSession, source_dir: str, ledger: str | None = None) -> DataFrame:
    """The secrets of every document: counts by kind, all spans, and their digest.

    Spans are written kind:start:end and joined by commas. Without ``ledger`` a new one is begun.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, ledger or fresh_dir(spark, "secret-ledger"))
    kinds = F.transform("secrets", lambda x: F.substring_index(x["rule"], "@", 1))
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in RULES]
    spans = F.array_join(F.transform("secrets", lambda x: F.concat_ws(
        ":", F.substring_index(x["rule"], "@", 1), x["start"].cast("string"), x["end"].cast("string"))), ",")
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
