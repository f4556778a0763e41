"""Scanning every version of every text for secrets, each distinct text once.

Texts are addressed by the hash of their content.  A ledger records which rules have
been applied to which content and what they found.  A run scans only content that is
new to the ledger, or older content with rules that are new or changed, adds the
findings to the ledger and then joins them to all places where the content occurs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwise.llm.arrow import add_text_columns


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, left to right without overlap, whose ``group`` has ``shortest`` characters or more.

    ``words`` are texts in lower case one of which every match contains; they only save time.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    words: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        """Changes with anything that changes what is found."""
        return hashlib.sha256(repr((self.kind, self.pattern, self.group, self.shortest)).encode()).hexdigest()[:16]


#: Assigned credentials, cloud access keys, long hexadecimal keys, private keys and access tokens of code hosts.
RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, ("akia",)),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, ("private key-----",)),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1, ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
)
#: Hexadecimal digits as 0, all other characters as a blank.
_HEX_MAP = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
SPANS = T.ArrayType(T.StructType([T.StructField("rule", T.StringType()), T.StructField("kind", T.StringType()),
                                  T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def find_secrets(text: str, rules: Sequence[Rule]) -> list[dict]:
    """The spans (code points, end exclusive) that each rule finds in ``text``."""
    lower = text.lower()
    found = []
    for rule in rules:
        if rule.words and not any(w in lower for w in rule.words):
            continue
        if rule.kind == "hex" and b"0" * rule.shortest not in text.encode("utf-8", "replace").translate(_HEX_MAP):
            continue
        found += [{"rule": rule.version, "kind": rule.kind, "start": m.start(), "end": m.end()}
                  for m in re.finditer(rule.pattern, text) if m.end(rule.group) - m.start(rule.group) >= rule.shortest]
    return found


def _read_ledger(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``versions`` with new columns blob (content hash) and found (spans).

    ``ledger`` is a folder on shared storage; it is created by the first run.  A null
    text counts as empty.  Repeated rows and equal texts share one scan and all get its
    findings.  Input columns named blob or found are replaced.
    """
    spark = versions.sparkSession
    current = {r.version: r for r in rules}
    text = F.coalesce(F.col(text_col), F.lit(""))
    contents = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    known = _read_ledger(spark, ledger)
    if known is None:
        contents = contents.withColumn("done", F.lit(None).cast("array<string>"))
    else:
        done = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        contents = contents.join(done, "blob", "left")
    todo = F.array_except(F.array(*map(F.lit, current)), F.coalesce("done", F.array().cast("array<string>")))
    contents = contents.select("blob", "text", todo.alias("rules")).where(F.size("rules") > 0)
    # The rules that are due travel in front of the text.
    due = contents.select("blob", "rules", F.concat(F.array_join("rules", ","), F.lit("\n"), F.col("text")).alias("text"))

    def scan(texts: list[str]) -> list[list]:
        parts = [t.split("\n", 1) for t in texts]
        return [[find_secrets(text, [current[v] for v in versions.split(",")]) for versions, text in parts]]

    found = add_text_columns(due, "text", [T.StructField("found", SPANS)], lambda: scan).drop("text")
    found.write.mode("append").parquet(ledger)

    findings = (spark.read.schema(found.schema).parquet(ledger).where(F.size("found") > 0).groupBy("blob")
                .agg(F.flatten(F.collect_list("found")).alias("found")))
    kept = [c for c in versions.columns if c.lower() not in ("blob", "found")]
    named = versions.select(*kept, F.sha2(text, 256).alias("blob")).join(findings, "blob", "left")
    ours = F.filter(F.coalesce("found", F.array().cast(SPANS)), lambda s: s["rule"].isin(*current))
    return named.select(*kept, "blob", ours.alias("found"))
